"""DuckDB reference query for the source consolidation job."""

from catalogspark.plans.enrichment_sql import ENRICHED_INVENTORY
from catalogspark.plans.inventory_sql import CLEAN_INVENTORY
from catalogspark.plans.suppliers_sql import SUPPLIER_ROWS

CONSOLIDATED_SOURCES = f"""
SELECT 'COSING' AS source, line_id AS origin_id, 0::BIGINT AS row_no, ref_no,
       i.* EXCLUDE (line_id, ref_no), e.* EXCLUDE (inci_name, cas)
FROM ({CLEAN_INVENTORY}) i JOIN ({ENRICHED_INVENTORY}) e ON i.inci_name = e.inci_name
UNION ALL BY NAME
SELECT file_id AS origin_id, * EXCLUDE (file_id) FROM ({SUPPLIER_ROWS})"""
