"""Small edge-case input tables, sampled from small value sets to force ties and duplicates.

All data is synthetic, and many of the documents are intentionally corrupted.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import CONCEPT_MAP, make_directory_body, fact, payload, profile

CIKS = [0, 1, 2, 3, 4, 5, 7, 10, 12345678901]
TICKERS = ["AA", "aa", "BB", "Cc", "DD", " AA", "ÉÉ", "éé", "😀", "ｚ"]
NAMES = [
    "Acme Tools",
    "ACME TOOLS!",
    "Acme Tools Co",
    "Ácme Tools",
    "",
    "Ab",
    "😀",
    "ｚ",
    "O'Neil",
]
INDUSTRIES = [
    "Pooled Trusts",
    "Pooled Trusts",
    "Pooled Trusts",
    "pooled trusts",
    "",
    None,
]
YEARS = [2018, 2019, 2020, 2021, 2022, 2023, 2024]
LOAD_TIMESTAMPS = [datetime(2020, month, 1, 5) for month in range(1, 13)] + [
    datetime(2021, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 3, 13, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2025, 1, 1, 0, 0, 0, 500000),
]
RUN_TIMESTAMPS = [
    datetime(2025, 8, 1),
    datetime(2025, 8, 1, 0, 0, 0, 1),
    datetime(2026, 3, 8, 2, 30),
]
TAGS = [(row["taxonomy"], row["raw_tag"]) for row in CONCEPT_MAP] * 3 + [
    ("us-gaap", "ForeignRevenue"),
    ("us-gaap", "netrevenue"),
    ("us-gaap", "Sales "),
    ("US-GAAP", "Sales"),
    ("ifrs-full", 'Odd.Tag "x"'),
    ("dei", "CommonSharesInIssue"),
    ("dei", "CommonSharesInIssue"),
]
INVALID_VALUES = [
    None,
    True,
    7,
    1.5,
    "n/a",
    "",
    "12",
    "2021-02-30",
    "2021-2-3",
    2**31,
    2**63,
    [],
    {},
]
INVALID_VALUES += [2021.0, "2021.00"]
DRAFT_LINES = [
    "raw_tag,taxonomy,standard_concept,sign,notes",
    "Sales,us-gaap,revenue,+1,",
    'Profit,us-gaap,net_income,1,"a, ""quoted"" note"',
    "Deficit,us-gaap,net_income,1,flipped",
    '"Sales ",us-gaap,"revenue","-1",""',
    'Odd.Tag "x",ifrs-full,total_assets,1, spaced ',
    "ForeignRevenue,us-gaap,revenue,1,moved",
    "Capital,us-gaap,total_assets,1,",
    "Debts,us-gaap,total_liabilities,1,",
    "Debts,ifrs-full,total_liabilities,01,",
    'Holdings,us-gaap,total_assets,1,"unclosed',
    "Holdings,us-gaap,total_assets,1",
    "#Hash,us-gaap,revenue,1,back\\slash",
    "Extra,us-gaap,revenue,1,a,b",
    "Case,us-gaap,Revenue,1,",
    ",,,,",
    " ",
    "",
    None,
]


def generate_edge_case_tables(
    seed: int, num_facts: int = 2500
) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    issuer_tables = _build_complete_issuer()
    random_tables = _generate_random_tables(Random(seed), num_facts)
    return {
        name: rows + issuer_tables.get(name, []) for name, rows in random_tables.items()
    }


def _build_complete_issuer() -> dict[str, list[dict]]:
    """Build an issuer with every concept, a fiscal year gap and an out-of-range margin.

    Its facts appear both as ingested rows and in a fetched payload. Random sampling rarely
    produces this combination.
    """
    values_by_tag = {
        "Sales": 2.0,
        "Profit": 50.0,
        "Holdings": 90.0,
        "Capital": 40.0,
        "Debts": 50.0,
    }
    years = (2018, 2021, 2022, 2023)
    tags = {
        tag: {
            "units": {
                "USD": [
                    {"val": value, "accn": f"{y}", "fy": y, "fp": "FY"} for y in years
                ]
            }
        }
        for tag, value in values_by_tag.items()
    }
    body = json.dumps({"cik": 50, "entityName": "x", "facts": {"us-gaap": tags}})
    overrides = {"sic_description": INDUSTRIES[0], "loaded_at": datetime(2025, 2, 1)}
    return {
        "company_facts": [
            fact(
                cik=50, fy=year, raw_tag=tag, value=value, loaded_at=LOAD_TIMESTAMPS[0]
            )
            for year in years
            for tag, value in values_by_tag.items()
        ],
        "submissions": [
            profile(cik="50", **overrides),
            profile(tickers="AA", **overrides),
        ],
        "facts_payloads": [payload(500, body, fetched_at=RUN_TIMESTAMPS[0])],
        "ticker_payloads": [
            payload(
                500, make_directory_body((50, "ACME")), fetched_at=RUN_TIMESTAMPS[-1]
            )
        ],
        "universe_requests": [{"request_id": 500, "tickers": "ACME"}],
    }


def _generate_random_tables(rng: Random, num_facts: int) -> dict[str, list[dict]]:
    ingested_facts = _random_ingested_facts(rng, num_facts)
    return {
        "company_facts": ingested_facts,
        "submissions": [_random_profile(rng) for _ in range(90)],
        "ticker_map": [_random_listing(rng) for _ in range(70)],
        "facts_payloads": _random_payloads(
            rng, 40, lambda: _random_facts_document(rng, ingested_facts)
        ),
        "submission_payloads": _random_payloads(
            rng, 60, lambda: _random_profile_document(rng)
        ),
        "ticker_payloads": _random_payloads(
            rng, 40, lambda: _random_directory_page(rng)
        ),
        "lookup_payloads": _random_lookup_payloads(rng, ingested_facts),
        "universe_requests": [
            {"request_id": n, "tickers": _random_request(rng)} for n in range(20)
        ],
        "closing_prices": [_random_price(rng) for _ in range(900)],
        "concept_map": CONCEPT_MAP,
        "concept_map_draft": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(DRAFT_LINES, 1)
        ],
        "tag_reviews": [
            {"review_id": n, "taxonomy": taxonomy, "raw_tag": tag, "verdict": verdict}
            for n, (taxonomy, tag) in enumerate(TAGS * 2)
            for verdict in [rng.choice(["none", "revenue", "Revenue", None])]
        ],
    }


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _random_fact(rng: Random) -> dict:
    year = rng.choice(YEARS)
    taxonomy, tag = rng.choice(TAGS)
    trend_value = float(100 * (year - 2015) + rng.randrange(3))
    return {
        "cik": rng.choice([1, 1, 1, *CIKS]),
        "taxonomy": taxonomy,
        "raw_tag": tag,
        "unit": (
            "shares" if taxonomy == "dei" else rng.choice(["USD"] * 6 + ["EUR", "usd"])
        ),
        "value": _maybe_edge_case(rng, trend_value, 0.0, -0.0, -5.0, 0.25, 1e6),
        "fy": _maybe_edge_case(rng, year, None, year - 1),
        "fp": _maybe_edge_case(
            rng, rng.choice(["FY", "FY", "Q1", "Q2", "Q3"]), None, "", "fy"
        ),
        "form": _maybe_edge_case(rng, "10-K", None, "", "10-K/A"),
        "frame": _maybe_edge_case(rng, None, "", "CY2020"),
        "accn": _maybe_edge_case(rng, f"{year}-{rng.randrange(3)}", "", "😀", "ｚ"),
        "start_date": _maybe_edge_case(
            rng, date(year, 1, 1), None, date(year + 1, 1, 1)
        ),
        "end_date": _maybe_edge_case(
            rng, date(year, 12, 31), None, date(year - 1, 12, 31)
        ),
        "filed": _maybe_edge_case(
            rng, date(year + 1, 3, rng.choice([1, 13, 31])), None
        ),
        "loaded_at": rng.choice(LOAD_TIMESTAMPS),
    }


def _random_corrected_fact(rng: Random, row: dict) -> dict:
    column = rng.choice(
        ["value", "fy", "form", "filed", "frame", "loaded_at", "loaded_at"]
    )
    return row | {column: _random_fact(rng)[column]}


def _random_ingested_facts(rng: Random, count: int) -> list[dict]:
    rows = [_random_fact(rng) for _ in range(count)]
    for _ in range(count // 2):
        rows.append(
            _random_corrected_fact(rng, _random_corrected_fact(rng, rng.choice(rows)))
        )
    # Add a load volume spike, and versions whose key fields differ only in delimiter position.
    rows += [_random_fact(rng) | {"cik": 7, "loaded_at": LOAD_TIMESTAMPS[-2]}] * 150
    for row in rng.sample(rows, 40):
        rows.append(_random_corrected_fact(rng, row) | {"accn": "x|y"})
        rows.append(
            _random_corrected_fact(rng, row) | {"unit": f"{row['unit']}|x", "accn": "y"}
        )
    # Add issuers that stopped filing.
    rows += [
        _random_fact(rng) | {"cik": cik, "fp": "FY", "filed": date(2019, 3, 1)}
        for cik in range(20, 40)
    ]
    rng.shuffle(rows)
    return rows


def _random_cik_string(rng: Random) -> str:
    cik_str = str(rng.choice(CIKS[:-2] + [CIKS[-1], 99])).zfill(rng.choice([1, 10]))
    return _maybe_edge_case(rng, cik_str, "", "x1", "1\n", " 1", "-1", "１", "1" * 19)


def _random_profile(rng: Random) -> dict:
    return {
        "cik": _random_cik_string(rng),
        "name": rng.choice(NAMES),
        "tickers": _maybe_edge_case(
            rng, ",".join(rng.sample(TICKERS, 2)), None, "", ",AA"
        ),
        "exchanges": rng.choice([None, "", "North", "North,South"]),
        "sic": rng.choice([None, "", "1000", "2000", "x"]),
        "sic_description": rng.choice(INDUSTRIES),
        "state_of_incorporation": _maybe_edge_case(rng, "QD", None, ""),
        "fiscal_year_end": _maybe_edge_case(rng, "1231", None),
        "loaded_at": rng.choice(LOAD_TIMESTAMPS[-7:]),
    }


def _random_listing(rng: Random) -> dict:
    return {
        "cik": rng.randrange(40),
        "ticker": rng.choice(TICKERS + [f"T{number}" for number in range(25)]),
        "title": rng.choice(NAMES[:2]),
        "loaded_at": rng.choice(LOAD_TIMESTAMPS[-6:]),
    }


def _random_price(rng: Random) -> dict:
    month_start = date(rng.choice(YEARS[-4:]), rng.choice([1, 1, 2, 3, 4]), 1)
    return {
        "ticker": rng.choice(TICKERS),
        "price_date": month_start + timedelta(rng.choice([-9, -8, -7, -1, 0, 12, 13])),
        "close_price": _maybe_edge_case(
            rng, float(rng.randrange(1, 9)), None, 0.0, -1.0
        ),
    }


def _random_request(rng: Random) -> str | None:
    tickers = rng.choices([*TICKERS, "", "\tbb ", " ", "NOPE"], k=rng.randrange(4))
    return _maybe_edge_case(rng, ",".join(tickers), None)


def _random_fact_entry(rng: Random, row: dict) -> dict:
    entry = {key: row[key] for key in ("accn", "fy", "fp", "form", "frame", "filed")}
    entry |= {"start": row["start_date"], "end": row["end_date"], "decimals": [None]}
    entry["val"] = _maybe_edge_case(rng, row["value"], str(row["value"]), "1e3", 17)
    entry["filed"] = _maybe_edge_case(
        rng, row["filed"], *(date(2025, m, 31) for m in (3, 5, 7))
    )
    return {key: v for key, v in entry.items() if v is not None or rng.random() < 0.5}


def _random_facts_document(rng: Random, ingested_facts: list[dict]) -> dict:
    cik = rng.choice(CIKS)
    issuer_facts = [row for row in ingested_facts if row["cik"] == cik][
        :60
    ] or ingested_facts
    facts: dict = {
        "empty": {},
        "us-gaap": {"Unused": {"units": rng.choice([{}, {"USD": []}])}},
    }
    for row in rng.choices(issuer_facts, k=rng.randrange(25)):
        tag_defaults = {"label": rng.choice([None, "A", "a", ""]), "units": {}}
        tag_defaults["description"] = rng.choice([None, "About it", "About"])
        tag = facts.setdefault(row["taxonomy"], {}).setdefault(
            row["raw_tag"], tag_defaults
        )
        entry = _random_fact_entry(rng, _random_corrected_fact(rng, row))
        tag["units"].setdefault(row["unit"], []).append(entry)
    return {
        "cik": _maybe_edge_case(rng, cik, f"{cik:010d}", 99),
        "entityName": "x",
        "facts": facts,
    }


def _random_profile_document(rng: Random) -> dict:
    def sample_values(*values):
        return rng.choices(values, k=rng.randrange(4))

    recent_filings = {
        "accessionNumber": sample_values("2020-1", "2021-0", "new-1", "new-2", ""),
        "form": sample_values("10-K", ""),
        "filingDate": sample_values("2024-02-29", "2025-01-01"),
        "primaryDocument": sample_values("a.htm"),
        "primaryDocDescription": sample_values("Annual report", ""),
    }
    return {
        "cik": _random_cik_string(rng),
        "name": rng.choice(NAMES),
        "tickers": sample_values(*TICKERS, ""),
        "sicDescription": rng.choice(INDUSTRIES),
        "Sic": 5,
        "sic": rng.choice([None, "1000", "2000"]),
        "exchanges": sample_values("North", "South"),
        "stateOfIncorporation": rng.choice([None, "QD"]),
        "fiscalYearEnd": rng.choice([None, "0630"]),
        "filings": _maybe_edge_case(
            rng, {"recent": recent_filings}, {}, {"recent": {}}
        ),
    }


def _random_directory_page(rng: Random) -> dict:
    def make_entry() -> dict:
        required_fields = {
            "cik_str": rng.choice(CIKS),
            "ticker": rng.choice(TICKERS),
            "title": "T",
        }
        optional_fields = {
            key: rng.choice(INVALID_VALUES) for key in ("exchange", "lot_size")
        }
        return required_fields | rng.choice([{}, optional_fields])

    ordinals = rng.sample(["0", "1", "01", "2", "3", "9" * 18], rng.randrange(5))
    return {
        ordinal: make_entry()
        for ordinal in _maybe_edge_case(rng, ordinals, ["x"], ["9" * 19])
    }


def _random_lookup_payloads(rng: Random, ingested_facts: list[dict]) -> list[dict]:
    def make_document() -> dict:
        row = rng.choice(ingested_facts)
        header = {"taxonomy": row["taxonomy"], "tag": row["raw_tag"]}
        issuer = {"cik": row["cik"], "entityName": "x"}
        entries = [
            _random_fact_entry(rng, _random_corrected_fact(rng, row)) for _ in range(3)
        ]
        data = [
            entry | issuer | _maybe_edge_case(rng, {}, {"cik": 99}) for entry in entries
        ]
        frame_fields = {
            "ccp": "CY2020",
            "uom": row["unit"],
            "pts": rng.choice([None, 9, "3"]),
        }
        frame_fields["label"] = rng.choice([None, "A frame"])
        return (
            header
            | issuer
            | frame_fields
            | {"units": {row["unit"]: entries}, "data": data}
        )

    return [
        row | {"feed": _maybe_edge_case(rng, rng.choice(["concept", "frame"]), "Frame")}
        for row in _random_payloads(rng, 120, make_document)
    ]


def _random_payloads(rng: Random, count: int, make_document) -> list[dict]:
    return [
        {
            "payload_id": payload_id,
            "request_cik": payload_id % 25,
            "fetched_at": rng.choice(RUN_TIMESTAMPS),
            "body": _random_payload_body(rng, make_document()),
        }
        for payload_id in range(count)
    ]


def _random_payload_body(rng: Random, document: dict) -> str | None:
    if rng.random() < 0.3:
        _corrupt(rng, document)
    json_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    body = json.dumps(document, default=str, **json_options)
    return _maybe_edge_case(
        rng, body, None, "", "null", body[:-1], body + "x", body * 2, f"[{body}]"
    )


def _corrupt(rng: Random, node: dict | list) -> None:
    """Delete one value at any depth, or replace it with one of ``INVALID_VALUES``, in place."""
    if node:
        key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
        if isinstance(node[key], dict | list) and rng.random() < 0.85:
            _corrupt(rng, node[key])
        elif rng.random() < 0.2:
            del node[key]
        else:
            node[key] = rng.choice(INVALID_VALUES)
