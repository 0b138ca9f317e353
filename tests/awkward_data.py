"""Generate a small market dataset in which nearly every row is an edge case.

All data, including the corrupted text, is synthetic. Values are sampled from short lists so that
duplicates, ties and key collisions are common.
"""

import random
from datetime import datetime, timedelta
from itertools import product

from gridtally.schema import FACTOR_HEADERS, READING_HEADERS, TRADE_HEADERS
from tests.builders import make_factor, make_path, make_reading

NAN = float("nan")

AGENTS = ["A1", "007", "_ñ a=%41+*"]
PERIODS = ["2023-12", "2024-01", "2024-02", "2024_02", "2024-13"]
VERSIONS = ["TxR", "TxF", "txf"]
CODES = [
    "m1",
    "M1",
    "m1 ",
    "\N{NO-BREAK SPACE}M1\t",
    "Ñ2",
    "ñ2",
    "003",
    'q";4',
    "",
    None,
]
CODES += ["e5", "s6", "two\nlines%0A\\", "#7", "CODIGO SIC"]
FLOWS = ["I", "I", "I", "E", "OA", "oa", "OA ", "", None]
COMPANIES = [*AGENTS, "B", "b", "C", None]
EDGE_CASE_SERIALS = [
    "0231",
    "1301",
    "0301",
    "01r15",
    "0115_b",
    "01",
    "1",
    "0229",
    "01 5",
]

EDGE_CASE_PATHS = [
    "A1/SIC/OTROS/2024-01/aenc0101.TxF",
    "A1/SIC/COMERCIA/2024-01/copia/aenc0101.TxF",
    "/SIC/COMERCIA/2024-01/aenc0101.TxF",
    "A1/SIC/COMERCIA//aenc0101.TxF",
    "A1/SIC/COMERCIA/2024-01/",
    "",
    *(
        make_path(name, "A1", "2024-01")
        for name in ["sub", "leeme.txt", "0101.TxF", "aenc0101."]
    ),
    *(
        make_path(name, "A1", "histórico")
        for name in ["aenc0101.TxF.zip", ".TxF", "a..b"]
    ),
    make_path("all1.x\n", "A1", "histórico"),
]
VALID_CELLS = [
    "1",
    "1",
    "2.50",
    " 3 ",
    "-.5",
    "6.",
    "1e2",
    "+7",
    "0",
    "",
    "NA",
    "nan",
    '"8"',
    '""',
]
INVALID_CELLS = [
    "1,5",
    "x",
    " ",
    "1e",
    "0x10",
    "1d",
    "Infinity",
    '"a;b"',
    '"say ""hi"""',
    'a"b',
]
INVALID_CELLS += [
    "TRUE",
    '"open',
    '"a"b',
    "\x85",
    "ñ\r",
    "1234567890123456789",
    " NA",
    "\\",
]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 2, 8) + timedelta(hours=12 * rng.randrange(12))


def _random_serial(rng: random.Random, period: str) -> str:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_SERIALS)
    return f"{period[-2:]}{rng.choice([1, 2, 3, 4, 5, 8, 9, 15, 28]):02d}"


def _random_scope(rng: random.Random) -> dict:
    return {
        "agent": rng.choices(AGENTS, [6, 3, 1])[0],
        "period": rng.choices(PERIODS, [5, 5, 5, 1, 1])[0],
        "version": rng.choices(VERSIONS, [10, 10, 1])[0],
    }


def _random_hours(rng: random.Random) -> list:
    values = [0.0, -0.0, 1.0, 1.0, 2.5, -2.5, 1.0004, 40.0, None, NAN]
    hours: list = []
    while len(hours) < 24:
        hours += [rng.choice(values)] * rng.choice([1, 3, 12, 24, 24])
    return hours[:24]


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        scope = _random_scope(rng)
        code = rng.choice(CODES)
        flow = {"e5": "OA", "s6": "I"}.get(code, rng.choice(FLOWS))
        serial = _random_serial(rng, scope["period"])
        rows.append(
            make_reading(
                serial,
                code,
                flow,
                _random_hours(rng),
                published_at=_random_timestamp(rng),
                **scope,
            )
        )
    return rows + rng.sample(rows, 150)


def _generate_factors(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1200):
        scope = _random_scope(rng)
        rows.append(
            make_factor(
                _random_serial(rng, scope["period"]),
                rng.choice([*CODES, "unread"]),
                rng.choice([1.25, 1.25, 1.25, 2.0, -1.25, 0.0, None, NAN]),
                voltage_level=rng.choice(["1", "1", "1", "2", None]),
                importer=rng.choice([scope["agent"]] * 20 + COMPANIES),
                exporter=rng.choice(["B"] * 20 + COMPANIES),
                published_at=_random_timestamp(rng),
                **scope,
            )
        )
    rows.append(make_factor("0501", "alone", 1.0, importer="Z", exporter="Z"))
    return rows + rng.sample(rows, 80)


def _generate_listing(rng: random.Random) -> list[dict]:
    paths = list(EDGE_CASE_PATHS)
    for _ in range(900):
        scope = _random_scope(rng)
        family = rng.choice(["aenc", "aenc", "tfroc", "tfroc", "AENC", "all", "_año "])
        file_name = f"{family}{_random_serial(rng, scope['period'])}.{scope['version']}"
        paths.append(make_path(file_name, scope["agent"], scope["period"]))
    for (version, num_days), agent in product(
        [("TxF", 29), ("TxR", 28), ("Tx3", 29)], AGENTS
    ):
        file_names = (f"aenc02{day + 1:02d}.{version}" for day in range(num_days))
        paths += [make_path(file_name, agent, "2024-02") for file_name in file_names]
    return [
        {
            "path": path,
            "size_bytes": rng.choice([None, 0, 5, 9]),
            "published_at": _random_timestamp(rng),
        }
        for path in paths + rng.choices(paths, k=500)
    ]


def _generate_file_content(rng: random.Random, family: str) -> bytes:
    headers = {
        "aenc": [*READING_HEADERS.values(), "NOMBRE"],
        "tfroc": [*FACTOR_HEADERS.values()],
        "contrato": [*TRADE_HEADERS.values(), "tipo"],
    }.get(
        family,
        ["K", "k", "No. [1]", "Agent", '"a;b"', "`x`", "${system:java.version}", ""],
    )
    headers = (
        rng.sample(headers, len(headers) - (rng.random() < 0.2))
        + headers[: rng.random() < 0.2]
    )

    def random_cell(header: str) -> str:
        if header.startswith("CODIGO"):
            return rng.choice(["m1", "M1", " m1", "003", "ñ2", '"q;4"', "NULL"])
        if header == "IMPO - EXPO":
            return rng.choice(["I", "E", "OA", "OA", ""])
        return rng.choice(
            INVALID_CELLS if rng.random() < 0.4 / len(headers) else VALID_CELLS
        )

    lines = [""] * rng.randrange(2) + [";".join(headers)]
    for _ in range(rng.choice([0, 3, 6, 9])):
        cells = [random_cell(header) for header in [*headers, "one too many"]]
        record = ";".join(cells[: rng.choices([-1, -3, None], [10, 1, 1])[0]])
        lines += rng.choices([[record], [record, record], ["", record]], [6, 1, 1])[0]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return rng.choices([text, text.rstrip("\r\n"), "", "\r\n\n"], [9, 9, 1, 1])[
        0
    ].encode("latin-1")


def _generate_raw_files(rng: random.Random) -> list[dict]:
    files = {path: _generate_file_content(rng, "aenc") for path in EDGE_CASE_PATHS}
    folders = [("A1", "2024-01"), ("A1", "2024-13"), (AGENTS[2], "2024-01")]
    families = ["aenc", "tfroc", "contrato", "Contrato", "_año "]
    for folder, family, serial in product(
        folders, families, ["0101", "0102", "01r02", "0231"]
    ):
        original = files[make_path(f"{family}{serial}.TxR", *folder)] = (
            _generate_file_content(rng, family)
        )
        revised = rng.choice(
            [
                original,
                original.replace(b"\r\n", b"\n"),
                original + original[-60:],
                _generate_file_content(rng, family),
            ]
        )
        files[
            make_path(f"{family}{serial}.{rng.choice(['TxF'] * 5 + ['txf'])}", *folder)
        ] = revised
    files[make_path("vacio01.TxF", "A1", "2024-01")] = b""
    files[make_path("flags01.TxF", "A1", "2024-01")] = (
        b"ON;N;NONE\ntrue; +1 ;NA\nFALSE;007;"
    )
    return [
        {"path": path, "published_at": _random_timestamp(rng), "content": content}
        for path, content in files.items()
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "agent": rng.choice(["A1"] * 6 + [*AGENTS, "a1", None]),
            "period": rng.choice(["2024-01"] * 6 + [*PERIODS, "2024-01 ", None]),
            "choice": rng.choice(["1", "2", "3"] * 3 + ["3", "0", " 1", None]),
            "family": rng.choice(
                ["aenc", "contrato", "_año ", "vacio", "all", "none", None]
            ),
            "version": rng.choice([*VERSIONS, "TxF", "Tx3", "TXF", None]),
        }
        for request_id in range(600)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for the five input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "meter_readings": _generate_readings(rng),
        "loss_factors": _generate_factors(rng),
        "file_listing": _generate_listing(rng),
        "raw_files": _generate_raw_files(rng),
        "job_requests": _generate_requests(rng),
    }
