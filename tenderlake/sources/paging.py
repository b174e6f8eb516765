"""Requesting the pages of one scan, one after another. This runs inside tasks."""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import Enum, auto
from itertools import batched
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType

from tenderlake.schema import API_PAGES, build_struct, merge_schemas
from tenderlake.sources import web

# The source's endpoint, and its names for the columns that describe a request.
ENDPOINT = "/v1/contratacoes/publicacao"
PARAMETER_NAMES = {
    "data_inicial": "dataInicial",
    "data_final": "dataFinal",
    "modalidade": "codigoModalidadeContratacao",
    "pagina": "pagina",
}

RESPONSES = merge_schemas(API_PAGES, build_struct(url=StringType()))

DEFAULT_RETRIES = 2
DEFAULT_RETRY_DELAY = 60.0

# A page's id is composed from its scan, attempt and number, so ids are unique and ordered without
# any coordination between tasks. These are the sizes of the parts.
_ATTEMPTS_PER_SCAN = 10
_PAGES_PER_ATTEMPT = 1_000_000
MAX_PAGES = _PAGES_PER_ATTEMPT - 1

_RESPONSES_PER_BATCH = 32

# Takes a URL, its page number and a time-out. Returns status and body, or raises `web.NO_ANSWER`.
GetPageFn = Callable[[str, int, float], tuple[int | None, str | None]]


class PageStatus(Enum):
    """What a response means for the walk. `operators.pages` judges what a scan came to."""

    GO_ON = auto()
    FINISH = auto()
    FAIL = auto()


@dataclass(frozen=True)
class Paginator:
    """An endpoint, what goes into each request to it, and how patient to be with it."""

    base_url: str
    endpoint: str = ENDPOINT
    parameters: Mapping[str, object] = field(default_factory=dict)
    timeout: float = web.DEFAULT_TIMEOUT
    retries: int = DEFAULT_RETRIES
    retry_delay: float = DEFAULT_RETRY_DELAY
    max_pages: int = MAX_PAGES

    def __post_init__(self) -> None:
        web.validate_url(self.base_url)
        self.require_unset({"pagina": 1})
        if self.timeout <= 0 or self.retry_delay < 0:
            raise ValueError(
                "the time-out must be positive and the retry delay not negative"
            )
        if self.retries not in range(_ATTEMPTS_PER_SCAN - 1):
            raise ValueError(f"retries must be from 0 to {_ATTEMPTS_PER_SCAN - 2}")
        if self.max_pages not in range(1, MAX_PAGES + 1):
            raise ValueError(f"max_pages must be from 1 to {MAX_PAGES}")

    def require_unset(self, page: Mapping[str, object]) -> None:
        """Raise ValueError if `parameters` names something that describes this page."""
        if taken := set(self.parameters) & set(_get_request_parameters(page)):
            raise ValueError(f"the request itself sets {sorted(taken)}")

    def url(self, page: Mapping[str, object]) -> str:
        """The address of a page. What the page leaves null, such as a window, is not sent."""
        query = sorted({**self.parameters, **_get_request_parameters(page)}.items())
        return (
            f"{self.base_url.rstrip('/')}{self.endpoint}?{urlencode(query, doseq=True)}"
        )

    def walk(self, stretch: dict, get: GetPageFn) -> Iterator[dict]:
        """Request `first_page` to `last_page` of one attempt, until a page is the last or bad.

        Yields a row of `RESPONSES` per request. One without an answer has neither status nor body.
        """
        attempt_id = stretch["scan_id"] * _ATTEMPTS_PER_SCAN + stretch["attempt"]
        for number in range(stretch["first_page"], stretch["last_page"] + 1):
            page_id = (attempt_id * _PAGES_PER_ATTEMPT + number) % 2**63
            page = stretch | {"pagina": number, "page_id": page_id}
            page["url"] = self.url(page)
            try:
                page["http_status"], page["body"] = get(
                    page["url"], number, self.timeout
                )
            except web.NETWORK_ERRORS:
                page["http_status"] = page["body"] = None
            yield page | {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
            if (
                number < stretch["last_page"]
                and classify_response(page) is not PageStatus.GO_ON
            ):
                return


def classify_response(response: Mapping[str, object]) -> PageStatus:
    """Whether a response announces more pages, is the last one, or is of no use."""
    if response["http_status"] is None or response["http_status"] >= 400:
        return PageStatus.FAIL
    try:
        page = json.loads(response["body"] or "{}", parse_constant=int)
    except (ValueError, RecursionError):
        return PageStatus.FAIL
    if not isinstance(page, dict) or not isinstance(page.get("data"), list | None):
        return PageStatus.FAIL
    pages_left = page.get("paginasRestantes", 0)
    if type(pages_left) is not int:
        return PageStatus.FAIL
    return PageStatus.GO_ON if pages_left else PageStatus.FINISH


def to_arrow_batches(responses: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """The responses as Arrow batches, a few at a time since bodies can be large."""
    schema = to_arrow_schema(RESPONSES)
    for some in batched(responses, _RESPONSES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(some, schema)


def _get_request_parameters(page: Mapping[str, object]) -> dict[str, object]:
    named = {name: page.get(column) for column, name in PARAMETER_NAMES.items()}
    sent = {name: value for name, value in named.items() if value is not None}
    return dict(page.get("parameters") or ()) | sent
