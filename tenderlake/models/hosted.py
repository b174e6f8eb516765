"""A hosted language model behind a `generateContent` HTTP endpoint."""

import json

from tenderlake.arguments import DEFAULT_CALLS_PER_SECOND
from tenderlake.models.function import FunctionModel
from tenderlake.sources import web

API_KEY_HEADER = "x-goog-api-key"


def hosted_model(
    url: str,
    api_key: str | None,
    *,
    calls_per_second: float | None = DEFAULT_CALLS_PER_SECOND,
    connections: int = 4,
    timeout: float = web.DEFAULT_TIMEOUT,
    send: web.SendFn = web.send,
) -> FunctionModel:
    """Create a model that calls `url`. Raises ValueError immediately if the URL or key is missing.

    The API key is sent only in a header, so it never appears in URLs, query plans or error messages.
    """
    web.validate_url(url)
    if not api_key or not api_key.strip():
        raise ValueError("the hosted model needs an API key")
    headers = {"Content-Type": "application/json", API_KEY_HEADER: api_key.strip()}

    def send_prompt(prompt: str) -> str:
        payload = json.dumps({"contents": [{"parts": [{"text": prompt}]}]})
        status, body = send(url, timeout=timeout, body=payload, headers=headers)
        if status >= 400:
            raise RuntimeError(f"the model answered with HTTP status {status}")
        return _extract_reply_text(json.loads(body))

    return FunctionModel(send_prompt, calls_per_second, connections)


def _extract_reply_text(response: dict) -> str:
    candidate = (response.get("candidates") or [{}])[0]
    parts = candidate.get("content", {}).get("parts")
    if not parts:
        block_reason = response.get("promptFeedback", {}).get("blockReason")
        raise RuntimeError(
            f"the model gave no text: {block_reason or candidate.get('finishReason')}"
        )
    return "".join(part.get("text", "") for part in parts)
