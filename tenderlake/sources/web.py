"""The project's only HTTP client. Callers may supply a custom `SendFn` for proxies or signing."""

import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from http.client import HTTPException
from urllib.parse import urlsplit

DEFAULT_TIMEOUT = 30.0

# Raised by a `SendFn` when no complete response arrives: timeouts and connection failures.
NETWORK_ERRORS = (OSError, HTTPException)

SendFn = Callable[..., tuple[int, str]]


def validate_url(url: str) -> None:
    """Raise ValueError unless `url` is an absolute HTTP or HTTPS URL."""
    parts = urlsplit(url or "")
    if parts.scheme not in ("http", "https") or not parts.netloc:
        raise ValueError(f"not an HTTP address: {url!r}")


def send(
    url: str,
    *,
    timeout: float,
    body: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> tuple[int, str]:
    """GET a URL, or POST `body` to it, and return the status and text, even for HTTP errors."""
    request = urllib.request.Request(url, None if body is None else body.encode())
    for name, value in (headers or {}).items():
        # Credentials must not be forwarded to another host on a redirect.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")
