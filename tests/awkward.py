"""Edge-case test tables. All data is synthetic, and much of it is deliberately malformed."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
NAN = float("nan")

NAMES = [
    *(
        None,
        "",
        " ",
        "®",
        "® ®",
        "nan",
        "-",
        "GLYCERIN",
        "glycerin ",
        f"{NBSP}Glycerin",
    ),
    *(
        "A/(B)/ /B/GLYCERIN",
        "/",
        "ÉTHER OIL",
        "éther oil",
        "PEG\N{EN DASH}7 WAX",
        "OIL_X LEAF",
    ),
    *(
        '"Q", \\ ;|',
        "Sodium Chloride",
        "Sodium Chloridee",
        "\N{TEST TUBE} ACID",
        "x" * 101,
    ),
]
NUMBERS = [
    *(
        None,
        "",
        " ",
        "-",
        "None",
        "n/a 12",
        "56-81-5",
        "56-81-5",
        "56-81-5",
        f" 56-81-5{NBSP}",
    ),
    *("CAS 56815", "7732-18-5", "7732-18-4;7732-18-5", "98-92-0", "50-00-0", "64-17-5"),
]
ROLES = [
    None,
    "",
    " ,",
    "Solvent,solvent",
    "EMOLLIENT, perfuming",
    f"uv filter{NBSP},,SOLVENT",
]
TEXTS = [
    None,
    "",
    " ",
    "III/1",
    " III/1",
    "iii/1",
    "null",
    'a "b",\r\nc\\',
    "\rx\n",
    "#",
]
STRUCTURES = [None, "", "O", "CCO", "CCO", "CCCO", "CCCCO", "C(C", "CN", "CCN"]
FINGERPRINTS = {
    "": [1],
    "O": [],
    "CCO": [*range(20), None, 3],
    "CCCO": list(range(17)),
    "CCCCO": list(range(19, -1, -1)),
    "C(C": None,
    "CN": [None],
}
PRICES = [None, "", "ask", "0", "12,50 €/kg", "$1,234.56/g", "13.85 chf", "3 per ml"]
PRICES += ["£0.4/L", "125"]
HEADERS = [
    "Nom",
    " NAME ",
    "N° CAS",
    "Unit price",
    "Coût",
    "unité",
    "Devise",
    "Qté min",
    "",
    "a;b",
]
INVENTORY_HEADERS = (
    "COSING Ref No,INCI Name,CAS No,CAS No,Function,Restriction,x".split(",")
)
TIMES = [
    datetime(2026, 3, 1, 23, 30, tzinfo=UTC) + timedelta(hours=n) for n in range(3)
]


def _to_delimited_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def _generate_rows(rng, num_rows, **choices):
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(num_rows)
    ]


def _generate_ragged_rows(rng, width, values, max_rows):
    sizes = rng.choices(
        [0, 1, width, width, width, width + 1], k=rng.randint(0, max_rows)
    )
    return [rng.choices(values, k=size) for size in sizes]


def _generate_inventory_lines(rng):
    lines = []
    for file_no in range(6):
        header = rng.sample([*INVENTORY_HEADERS, "INCI name"], 8)[: 8 - file_no]
        preamble = [["sep=", ""], []][: file_no % 3]
        body = _generate_ragged_rows(rng, len(header), NAMES + NUMBERS + ROLES, 80)
        text = _to_delimited_text(
            [*preamble, *([header] if file_no else []), *body], lineterminator="\n"
        )
        lines += [
            {"file_name": f"{file_no}.csv", "line_text": line}
            for line in text.split("\n")
        ]
    return lines


def _generate_supplier_files(rng):
    files, cells = [], []
    values = NAMES + NUMBERS + PRICES + TEXTS
    for file_no in range(1, 61):
        header = rng.sample(HEADERS, rng.randint(1, 7))
        records = [[], header, *_generate_ragged_rows(rng, len(header), values, 12)][
            file_no % 2 :
        ]
        text = _to_delimited_text(
            records, delimiter=rng.choice(";,\t|"), quoting=csv.QUOTE_ALL
        )
        content = text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")
        file_names = [
            "A.csv",
            "B S.A..CSV",
            ".csv",
            "csv",
            "C.xlsx",
            "D.XLS",
            "E.Pdf",
            "F.",
        ]
        file_name = rng.choice(file_names)
        file_bytes = rng.choice([content] * 6 + [None, b"", b"\r\n"])
        files.append(
            {"file_name": file_name, "sent_at": TIMES[0], "file_bytes": file_bytes}
        )
        for sheet in rng.sample(["", "one", "two"], rng.randint(0, 3)):
            headers = rng.sample([*HEADERS, None], 5)
            grid = [
                ["Title", None],
                headers,
                *_generate_ragged_rows(rng, 5, values, 6),
            ][file_no % 3 :]
            cells += [
                {"file_id": file_no + 1, "sheet": sheet, "cells": row} for row in grid
            ]
    return files, cells


def _generate_responses(rng):
    cid_lists = ([1], [2, 1], [2**62], [4], [])
    cid_payloads = [json.dumps({"IdentifierList": {"CID": cids}}) for cids in cid_lists]
    compound = {"SMILES": "CCO", "InChI": "", "IUPACName": "é"}
    property_lists = [[compound, {}], [{"SMILES": ""}], [{"InChI": "x"}], []]
    property_payloads = [
        json.dumps({"PropertyTable": {"Properties": properties}})
        for properties in property_lists
    ]
    rows = []
    for endpoint, keys, valid_payloads in (
        ("cids", NUMBERS[1:] + [str(n) for n in range(40)], cid_payloads),
        (
            "property",
            ["1", "2", str(2**62)],
            property_payloads + property_payloads[:1] * 9,
        ),
    ):
        malformed_payloads = [None, "", "[]", "<html>"]
        malformed_payloads += [
            valid_payloads[0][:-1],
            valid_payloads[0] + "}",
            valid_payloads[0].replace('"', "'"),
        ]
        rows += _generate_rows(
            rng,
            3 * len(keys),
            endpoint=[endpoint],
            lookup_key=keys,
            attempt=[1, 2, 3],
            fetched_at=TIMES,
            http_status=[200] * 6 + [404, 429, 503, None],
            payload=valid_payloads * 2 + malformed_payloads,
        )
    responses = [
        {"response_id": response_id, **row} for response_id, row in enumerate(rows)
    ]
    return responses + responses[::5]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    files, cells = _generate_supplier_files(rng)
    ids = [None, 999, *range(1, 12)]
    return {
        "listings": _generate_rows(
            rng,
            400,
            source=[None, "", "COSING", "cosing", "ECHA", "supplier"],
            supplier=[None, "", "A", "a", "B", "é"],
            ingredient_name=NAMES,
            cas=NUMBERS,
            ec=TEXTS,
            function_list=ROLES,
            restriction=TEXTS,
            smiles=STRUCTURES,
            price_raw=PRICES,
            unit=[None, "", "", "KG", "L", " kg", "g"],
            currency=[None, "", "", "USD", "usd", "CHF "],
            density=[None, 0.0, -1.0, NAN, float("inf"), 0.8],
            price_includes_vat=[None, True, False],
            country=[None, " ", "DE", "US", "de"],
            in_stock=[None, 0, 1, 2],
            listed_at=[None, *TIMES],
        ),
        "ingredients": _generate_rows(
            rng,
            120,
            inci_name=NAMES,
            cas_no=NUMBERS,
            ec_no=TEXTS,
            description=TEXTS,
            restriction=TEXTS[:4],
            function_list=ROLES,
            cid=[None, "", "7"],
            smiles=STRUCTURES,
            formula=[None, "", " C2H6O", "C2H6O", "C5-2", "(CH2)n", "Xx"],
            iupac_name=NAMES,
            checked=[None, "", " TRUE ", "False", "0"],
        ),
        "inventory_lines": _generate_inventory_lines(rng),
        "catalogue_files": files,
        "catalogue_cells": cells,
        "lookup_responses": _generate_responses(rng),
        "functional_roles": _generate_rows(
            rng, 60, ingredient_id=ids, role=[None, "", "solvent", "Z"]
        ),
        "molecular_descriptors": _generate_rows(
            rng, 25, ingredient_id=ids, logp=[None, 1.0, 2.0]
        ),
        "structures": 2
        * [
            {
                "smiles": smiles,
                "bits": bits,
                "logp": rng.choice([None, NAN, 1.5]),
                "tpsa": 20.0,
            }
            for smiles, bits in FINGERPRINTS.items()
        ],
        "search_requests": _generate_rows(
            rng,
            150,
            query_text=[
                None,
                "",
                " ",
                "GLY",
                "Éther",
                "(b",
                "^g.*n$",
                "[",
                "oil|wax",
                "*",
                "\\",
            ],
            match_mode=[None, "regex", "literal"],
            categories=[
                None,
                None,
                [],
                [None],
                ["Autre", "Autre", "autre", "Filtre UV"],
            ],
            matters=[None, None, [], ["Huile", None]],
            wanted_roles=[None, None, [], [None], ["SOLVENT", " perfuming"]],
        ),
        "similarity_requests": _generate_rows(
            rng, 60, inci_name=NAMES, smiles=STRUCTURES, top_n=[None, -1, 0, 2, 5000]
        ),
    }
