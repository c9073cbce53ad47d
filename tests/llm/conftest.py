import pytest

from tests.llm.corpora import SMALL_PARTITIONS_CONF
from tests.support import configured


@pytest.fixture
def finely_divided(spark):
    with configured(spark, SMALL_PARTITIONS_CONF):
        yield
