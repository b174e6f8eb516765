import json
import time
from contextlib import contextmanager

import pytest

from tenderlake.models.function import Client, FunctionModel
from tenderlake.models.hosted import hosted_model
from tenderlake.models.labeller import Labeller
from tenderlake.models.recorded import RecordedModel
from tenderlake.plans.categorize import classify
from tests.building import FOOD, HEALTH, calls, notice, collect_sorted_rows, stored
from tests.stand_ins import CountingModel

# Dummy key for tests; not a real credential.
API_KEY = "not-a-real-key"

RESPONSE_COLUMNS = ("numero_controle", "segmento_mei", "error_message", "calls_made")


def test_rate_limit_applies_across_tasks_and_includes_failed_calls(
    spark, tmp_path, output
):
    model = CountingModel(tmp_path, calls_per_second=10)
    notices_df = stored(
        spark, *(notice(f"K{n}", "broken" if n % 2 else "fine") for n in range(31))
    )
    classify(notices_df.repartition(8), model.labeller, output)
    call_times = model.times
    assert len(call_times) == 31
    assert call_times[-1] - call_times[0] > 2.7
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[10:]))
        > 0.6
    )


def test_slow_model_throughput_approaches_rate_limit_with_one_client_per_task(
    spark, tmp_path, output
):
    call_log_path = tmp_path / "calls"
    session_log_path = tmp_path / "sessions"

    def append_line(path, text):
        with path.open("a") as file:
            file.write(f"{text}\n")

    def respond(prompt):
        append_line(call_log_path, time.time())
        time.sleep(3)
        return prompt

    @contextmanager
    def connect():
        append_line(session_log_path, "opened")
        yield respond
        append_line(session_log_path, "closed")

    labeller = Labeller(
        FunctionModel(Client(connect), connections=2), template="{text}"
    )
    texts = {f"K{n:02d}": (FOOD, HEALTH)[n % 2] for n in range(20)}
    notices_df = stored(spark, *(notice(*item) for item in texts.items())).coalesce(1)
    responses_df = classify(notices_df, labeller, output).answers
    assert dict(collect_sorted_rows(responses_df, *RESPONSE_COLUMNS[:2])) == texts
    call_times = sorted(map(float, call_log_path.read_text().split()))
    assert 2.2 < (len(call_times) - 1) / (call_times[-1] - call_times[0]) < 2.55
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[1:])) > 0.3
    )
    assert (
        sorted(session_log_path.read_text().split()) == ["closed"] * 2 + ["opened"] * 2
    )


def test_invalid_responses_and_errors_are_isolated_per_row(spark):
    def respond(prompt):
        if prompt == "silent":
            raise TimeoutError
        return {"none": None, "number": 7, "half a pair": "\ud800" + FOOD}[prompt]

    notices_df = stored(
        spark, *(notice(t, t) for t in ("half a pair", "none", "number", "silent"))
    )
    responses_df = Labeller(FunctionModel(respond, None), template="{text}").label(
        notices_df.coalesce(1)
    )
    assert collect_sorted_rows(responses_df, *RESPONSE_COLUMNS) == [
        ("half a pair", FOOD, None, 1),
        ("none", None, "no reply", 1),
        ("number", None, "no reply", 1),
        ("silent", None, "TimeoutError", 1),
    ]


def test_hosted_client_sends_prompts_and_parses_responses(spark):
    def send(url, timeout, body, headers):
        assert API_KEY in headers.values() and API_KEY not in url and timeout == 30
        prompt = json.loads(body)["contents"][0]["parts"][0]["text"]
        if prompt == "busy":
            return 429, f"quota exceeded for {API_KEY}"
        if prompt == "rude":
            return 200, json.dumps({"promptFeedback": {"blockReason": "SAFETY"}})
        parts = [{"text": "Alimentação "}, {"text": "e Bebidas\n"}]
        return 200, json.dumps({"candidates": [{"content": {"parts": parts}}]})

    model = hosted_model("https://model.example/generate", API_KEY, send=send)
    assert model.calls_per_second == 2.5 and API_KEY not in repr(model)
    notices_df = stored(
        spark, notice("A", "pão"), notice("B", "busy"), notice("C", "rude")
    )
    assert collect_sorted_rows(
        Labeller(model, template="{text}").label(notices_df), *RESPONSE_COLUMNS
    ) == [
        ("A", FOOD, None, 1),
        ("B", None, "the model answered with HTTP status 429", 1),
        ("C", None, "the model gave no text: SAFETY", 1),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: hosted_model("https://model.example", None),
        lambda: hosted_model("https://model.example", " "),
        lambda: hosted_model("model.example", API_KEY),
        lambda: FunctionModel(None),
        lambda: FunctionModel(str, calls_per_second=0),
        lambda: FunctionModel(str, in_flight=0),
        lambda: Labeller(None),
        lambda: Labeller(FunctionModel(str), segments=()),
    ],
)
def test_rejects_invalid_model_config_at_construction(build):
    with pytest.raises(ValueError):
        build()


def test_recorded_calls_are_replayed_in_order(spark):
    call_log_df = calls(
        spark, ("A", None), ("A", FOOD), ("A", HEALTH), *[("B", None)] * 2, (None, "")
    )
    labeller = Labeller(RecordedModel(call_log_df.union(call_log_df)))
    notices_df = stored(spark, *(notice(key, "text") for key in (None, "A", "B", "C")))
    assert collect_sorted_rows(labeller.label(notices_df), *RESPONSE_COLUMNS) == [
        (None, "Outros", None, 1),
        ("A", None, "quota", 1),
        ("B", None, "quota", 1),
        ("C", None, "no reply", 0),
    ]
    assert collect_sorted_rows(
        labeller.label(notices_df, retry=True), *RESPONSE_COLUMNS
    ) == [
        (None, "Outros", None, 1),
        ("A", FOOD, None, 2),
        ("B", None, "quota", 2),
        ("C", None, "no reply", 0),
    ]
