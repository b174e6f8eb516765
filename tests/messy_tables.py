"""Generate small input tables with many data quality issues. All values are synthetic.

The data is skewed to exercise the hot-key code paths: one key accounts for a third of the records
and model calls, and one agency for a third of the notices.
"""

import json
from datetime import datetime, timedelta
from operator import attrgetter
from random import Random

import pyarrow.parquet as pq

from tenderlake.functions.segments import SEGMENTS
from tenderlake.schema import FIELDS, Field, FieldKind
from tenderlake.sources.dataset import SCHEMAS
from tests.building import make_arrow_table

KEYS = [*(f"K{number:02d}" for number in range(90)), "k01", "É1", "Ａ", "😀"]
HOT_KEY = "K07"
TEXTS = [
    "Manutenção de bombas d'água",
    "MANUTENCAO  DE BOMBAS D'AGUA",
    "manutenção\u00a0de bombas\n d'água",
    "Transporte escolar e transporte de água",
    "Curso de informática {text} 100% \\ 😀",
    "Serviços administrativos e outros",
    "urnas funerárias " * 80,
]
DATES = [
    *(f"2026-04-{day:02d}T09:00:00" for day in (4, 5, 5, 6, 6, 6, 8, 12, 20)),
    *(f"2026-03-{day:02d}T02:30:00" for day in (7, 8, 9, 12, 15, 25)),
    "2026-01-10T08:00:00",
    "2026-04-06T12:00:00",
    "2026-04-13T12:00:00",
    "2026-04-13T12:00:00Z",
    "2026-04-13T12:00:00.000",
    "2026-04-13T11:00:00-03:00",
    "2026-04-06T12:20:00+00:30",
    "2026-04-06T11:45:00-00:30",
    "2026-04-08T10:00:00+18:01",
    "2026-04-08T24:00:00",
    "2026-04-06 15:00:00",
    "2026-04-13",
    "2026-04-09 junk",
    "2026-02-30T10:00:00",
    "2026-03-99",
    "2062-04-06T10:00:00",
    "06/04/2026",
    " 2026-04-06",
    " ",
    "",
]
RAW_VALUES = {
    FieldKind.TEXT: [
        "a",
        "a",
        "b",
        " a\t",
        "\u3000b\x1f",
        "\u200ba",
        "007",
        "S/N",
        "",
        "\x85",
    ],
    FieldKind.DATE_TEXT: DATES,
    FieldKind.INTEGER: [
        "1",
        "1",
        "2",
        "3",
        "+4",
        " 02\u00a0",
        "-1",
        "1.0",
        "12a",
        "9" * 20,
        "١",
        "",
    ],
    FieldKind.AMOUNT: [
        "10",
        "10.0",
        "2.675",
        ".5",
        "5.",
        "1e3",
        "-3",
        "0",
        "1e999",
        "NaN",
        "1.234,56",
    ],
    FieldKind.FLAG: ["true", "FALSE", " True ", "sim", "1", ""],
}
STORED_VALUES = {
    FieldKind.TEXT: [
        "a",
        "b",
        "007",
        "S/N",
        "c d",
        *(f"p{number}" for number in range(25)),
    ],
    FieldKind.DATE_TEXT: DATES,
    FieldKind.INTEGER: [1, 1, 2, 3],
    FieldKind.AMOUNT: [10.0, 10.0, 2.675, 0.125, 0.001, 1234567.891, 55.5, -3.0, 0.0],
    FieldKind.FLAG: [True, False],
}
REPLIES = [
    None,
    None,
    "",
    "Transporte",
    "**SAÚDE E BEM-ESTAR**",
    "Outros ou Comércio em Geral",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    '{"data": null}',
    '{"data": {}}',
    '{"data": "x"}',
    '{"data": [], "paginasRestantes": null}',
    '{"data": [], "paginasRestantes": "0"}',
    '{"data": [], "paginasRestantes": 0.5}',
    '{"paginasRestantes": 2}',
    '{"data": [{"numeroControle": "K01"}',
    '{"data": []} trailing',
]


def _random_timestamp(random: Random) -> datetime:
    """Return a random timestamp inside a daylight-saving gap or in the days that follow it."""
    hours = random.choice([0, 0, 1, 23, 24, 25, 90, 400, 650])
    return datetime(2026, 3, 8, 2, 30, 0, random.choice([0, 750])) + timedelta(
        hours=hours
    )


def _random_notice(
    random: Random, values: dict, get_path, key: str | None, noise_rate: float
) -> dict:
    """Build a nested notice, randomising each minor field with probability `noise_rate`."""

    def sample_value(field: Field) -> object:
        if field.path == "numero_controle":
            return key
        if field.path == "objeto_compra":
            return random.choice([*TEXTS, None])
        if field.path == "orgao_entidade.cnpj" and random.random() < 1 / 3:
            return "007"
        choices = values[field.kind]
        return (
            random.choice([*choices, None])
            if random.random() < noise_rate
            else choices[0]
        )

    notice = {}
    for field in FIELDS:
        parent, _, name = get_path(field).rpartition(".")
        (notice.setdefault(parent, {}) if parent else notice)[name] = sample_value(
            field
        )
    return notice


def _random_incoming_key(random: Random) -> str | None:
    if random.random() < 1 / 3:
        return HOT_KEY
    return random.choice(
        [*KEYS[30:], *KEYS[30:], f" {KEYS[31]}\n", None, None, "", " "]
    )


def _generate_raw_notices(random: Random) -> list[dict]:
    rows = []
    for record_id in random.sample(range(-50, 2000), 400):
        key = _random_incoming_key(random)
        noise_rate = random.choice([0, 1, 1])
        row = _random_notice(
            random, RAW_VALUES, attrgetter("raw_path"), key, noise_rate
        )
        if random.random() < 0.1:
            row[random.choice(["orgaoentidade", "unidadeorgao", "amparolegal"])] = None
        metadata = {
            "run_id": random.choice([1, 2, 3, 5, 6, 9]),
            "received_at": _random_timestamp(random),
        }
        rows.append({"record_id": record_id, **metadata, **row})
    return rows + random.sample(rows, 20) + rows[:1] * 30


def _generate_stored_notices(random: Random) -> list[dict]:
    keys = [None, *KEYS[:70], *KEYS[-3:]]
    return [
        {
            **_random_notice(
                random, STORED_VALUES, attrgetter("path"), key, random.choice([0, 1, 1])
            ),
            "store_id": store_id,
            "segmento_mei": random.choice([None, None, None, *SEGMENTS[:2], "Outros"]),
        }
        for store_id, key in zip(random.sample(range(1000), len(keys)), keys)
    ]


def _random_element(random: Random) -> object:
    if random.random() < 0.04:
        return random.choice([None, 5, "text", [], {}])
    element = _random_notice(
        random, RAW_VALUES, attrgetter("json_path"), _random_incoming_key(random), 0.7
    )
    schema_drift_overrides = [
        {},
        {
            "anoCompra": 2026,
            "valorTotalEstimado": 12345678.9,
            "srp": True,
            "processo": 17,
        },
        {"aviso": None, "NumeroControle": "other"},
        {"orgaoEntidade": {"cnpj": 7, "sigla": {"deep": 1}}},
        {"unidadeOrgao": random.choice([None, "", "none", 0, [], [{"ufSigla": "a"}]])},
    ]
    return element | random.choice(schema_drift_overrides)


def _generate_api_pages(random: Random) -> list[dict]:
    windows = [
        ("20260405", "20260406"),
        ("20260401", "20260406"),
        ("20260307", "20260308"),
    ]
    rows = []
    for scan_id in range(50):
        start, end = random.choice(windows)
        scan = {
            "scan_id": scan_id,
            "run_id": random.randint(1, 6),
            "data_inicial": start,
        }
        scan |= {"data_final": end, "modalidade": random.choice([1, 1, 2])}
        for attempt in range(1, random.randint(2, 4)):
            n_pages = random.randint(1, 4)
            for page in range(1, n_pages + random.randint(1, 2)):
                elements = [
                    _random_element(random) for _ in range(random.randint(0, 4))
                ]
                body = json.dumps(
                    {"data": elements, "paginasRestantes": max(0, n_pages - page)}
                )
                response = {
                    "attempt": attempt,
                    "pagina": page,
                    "fetched_at": _random_timestamp(random),
                    "http_status": random.choices([200, 204, 500, None], [30, 1, 1, 1])[
                        0
                    ],
                    "body": (
                        random.choice(EDGE_CASE_BODIES)
                        if random.random() < 0.2
                        else body
                    ),
                }
                if random.random() < 0.95:
                    rows.append(scan | response)
    random.shuffle(rows)
    return [{**row, "page_id": page_id} for page_id, row in enumerate(rows)]


def _generate_model_replies(random: Random) -> list[dict]:
    rows = [
        {
            "call_id": call_id,
            "numero_controle": (
                HOT_KEY if random.random() < 1 / 3 else random.choice([*KEYS, None])
            ),
            "called_at": _random_timestamp(random),
            "reply": random.choice([*REPLIES, *SEGMENTS[:2]]),
            "error_message": random.choice(["quota", "blocked", None]),
        }
        for call_id in random.sample(range(1000), 240)
    ]
    return rows + random.sample(rows, 20)


def _generate_flow_runs(random: Random) -> list[dict]:
    run_params = [
        {},
        {"as_of": datetime(2026, 3, 1, 2, 30)},
        {"data_inicial": "20260301", "data_final": "20260406", "dias_alerta": 40},
        {"data_inicial": "2026-03-18"},
        {"data_inicial": "20260230"},
        {"data_inicial": "20260330", "data_final": "20260327", "dias_alerta": 0},
        {"categorization_limit": -1, "dias_alerta": -2},
        {"as_of": datetime(2026, 4, 6, 12), "categorization_limit": 0},
    ]
    return [
        {"run_id": run_id, "as_of": _random_timestamp(random), **row}
        for run_id, row in enumerate(run_params)
    ]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        "raw_notices": _generate_raw_notices(random),
        "stored_notices": _generate_stored_notices(random),
        "api_pages": _generate_api_pages(random),
        "model_replies": _generate_model_replies(random),
        "flow_runs": _generate_flow_runs(random),
        "segment_taxonomy": [
            {"segmento": s, "ordem": n} for n, s in enumerate(SEGMENTS, 1)
        ][::-1],
    }


def write(output_dir: str, rows_by_table: dict[str, list[dict]] | None = None) -> None:
    for name, rows in (rows_by_table or tables()).items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), f"{output_dir}/{name}.parquet"
        )
