"""Tests for drafting service calls. All students, replies and API keys are synthetic."""

import io
import json
from collections import Counter
from dataclasses import replace
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from earlybell.drafting.batches import (
    REQUEST_FIELDS,
    build_requests,
    draft_request_payloads,
)
from earlybell.drafting.calls import (
    CallConfig,
    generate_drafts,
    draft_with_retry_report,
    draft_with_service,
    split_into_waves,
    send_draft_requests,
)
from earlybell.drafting.fields import render_template
from earlybell.drafting.language_model import LanguageModelClient
from earlybell.drafting.merge import merge_model_drafts
from earlybell.drafting.personal import personalise
from earlybell.drafting.protocol import (
    Backoff,
    AuthenticationError,
    Reply,
    RetryingService,
    ServiceError,
    ask,
)
from earlybell.drafting.replies import call_outcomes
from earlybell.drafting.templates import DEFAULT_TEMPLATES, Template, allow_any_column
from earlybell.scoring.risk import read_scored_students
from earlybell.settings import COURSE_SETTINGS, InvalidSettings
from earlybell.storage.workspace import materialize
from tests.services import read_recorded_requests, make_scripted_service
from tests.support import (
    assert_same_rows,
    run_reference_query,
    frame,
    stopping_after,
    write_tables,
)


def make_absent_students(spark, base_dir, count):
    roster = [
        (i, f"S{i}", "Private Name", "C1", "0501234567") for i in range(1, count + 1)
    ]
    return materialize(
        read_scored_students(
            spark,
            write_tables(base_dir / "in", student_metadata=roster),
            COURSE_SETTINGS,
        )
    )


def make_tool_use_reply(*items, stop_reason="tool_use"):
    return Reply(
        json.dumps([{"type": "tool_use", "input": {"students": items}}]),
        stop_reason,
        10,
        1,
    )


def test_templates_round_half_even_and_do_not_expand_substituted_values(spark):
    schema = "student_id string, risk_score double, attendance_rate double, avg_practice_questions double"
    students_df = frame(
        spark,
        [("{risk_score}", 90.0, 0.125, 0.25), ("$1\\", 61.43, 1234.5, 12345678.75)],
        schema,
    )
    text_col = render_template(
        "{student_id}|{risk_score}|{attendance_rate:.0%}|{avg_practice_questions:.1f}|{unknown} 5%"
    )
    assert [row[0] for row in students_df.select(text_col).collect()] == [
        "{risk_score}|90.0|12%|0.2|{unknown} 5%",
        "$1\\|61.43|123450%|12345678.8|{unknown} 5%",
    ]


def test_payloads_contain_exactly_the_allowed_fields_in_slot_order(spark, any_dir):
    scores = {
        row["student_id"]: row for row in run_reference_query("score_students", any_dir)
    }
    batch_rows = run_reference_query("draft_batches", any_dir)
    slots = {
        (row["campus_id"], row["batch_no"], row["slot"]): row["student_id"]
        for row in batch_rows
    }
    for batch in draft_request_payloads(spark, any_dir).collect():
        ids = [
            slots.pop((batch.campus_id, batch.batch_no, slot + 1))
            for slot in range(batch.student_count)
        ]
        assert batch.student_ids == ids
        expected_payload = [
            {name: scores[student_id][name] for name in REQUEST_FIELDS}
            for student_id in ids
        ]
        assert json.loads(batch.payload) == expected_payload
    assert not slots


def test_generate_drafts_handles_each_call_outcome(spark, tmp_path):
    def make_draft(student_id):
        return {
            "student_id": student_id,
            "facilitator_summary": "Call.",
            "whatsapp_message": "Scripted",
        }

    script = {
        (2, 1): TimeoutError(),
        (3, 1): ServiceError("rate_limit"),
        (3, 2): TimeoutError(),
        (4, 1): ConnectionError(),
        (4, 2): KeyError("a bug in the service"),
        (5, 1): Reply("not json"),
        (6, 1): make_tool_use_reply(make_draft("S6"), stop_reason="max_tokens"),
        (7, 1): make_tool_use_reply({"student_id": "S7"}),
        (8, 1): make_tool_use_reply(make_draft("S1")),
    }
    config = CallConfig(
        make_scripted_service(tmp_path / "sent", script), str(tmp_path / "replies")
    )
    students_df = make_absent_students(spark, tmp_path, 8)
    drafts_df, usage = generate_drafts(
        students_df, DEFAULT_TEMPLATES, replace(COURSE_SETTINGS, batch_size=1), config
    )

    rows = drafts_df.orderBy("line_no").collect()
    assert [(row.generated_by, row.llm_error_reason) for row in rows] == [
        ("llm", None),
        ("llm", None),
        ("template", "rate_limit"),
        ("template", "max_retries_exceeded"),
        *[("template", "malformed_response")] * 3,
        (None, None),
    ]
    assert rows[0].whatsapp_message == "Hello"
    assert rows[2].facilitator_summary.startswith(
        "S3 cannot wait: score 90.0, in class on 0% of days"
    )
    assert usage == {
        "api_calls": 4,
        "input_tokens": 320,
        "output_tokens": 162,
        "fallbacks": 5,
    }
    sent_requests = read_recorded_requests(tmp_path / "sent")
    assert Counter(request["batch_no"] for request in sent_requests) == {
        1: 1,
        2: 2,
        3: 2,
        4: 2,
        5: 1,
        6: 1,
        7: 1,
        8: 1,
    }
    assert "Private" not in str(sent_requests) and "0501234567" not in str(
        sent_requests
    )


def test_unreachable_service_is_logged(spark, tmp_path, caplog):
    service = make_scripted_service(
        tmp_path / "sent", dict.fromkeys([(1, 1), (1, 2)], ConnectionError())
    )
    config = CallConfig(service, str(tmp_path / "replies"))
    _, usage = generate_drafts(
        make_absent_students(spark, tmp_path, 2),
        DEFAULT_TEMPLATES,
        COURSE_SETTINGS,
        config,
    )
    assert usage["fallbacks"] == 2 and "answered no request" in caplog.text


def test_cached_batches_are_not_resent(spark, tmp_path):
    requests_df = materialize(
        build_requests(make_absent_students(spark, tmp_path, 55), batch_size=10)
    )
    config = CallConfig(
        make_scripted_service(tmp_path / "sent"),
        str(tmp_path / "replies"),
        parallel_calls=2,
        wave_requests=2,
    )

    assert config.send(requests_df.filter("batch_no <= 2")).count() == 2
    for _ in range(2):
        batches_df = config.send(requests_df)
        assert (
            batches_df.count()
            == len(batches_df.collect())
            == len(read_recorded_requests(tmp_path / "sent"))
            == 6
        )

    changed_df = requests_df.withColumn(
        "payload", F.replace("payload", lit('"S55"'), lit('"S56"'))
    )
    assert (
        config.send(changed_df).count() == 6
        and len(read_recorded_requests(tmp_path / "sent")) == 7
    )


def test_concurrent_calls_match_replies_to_requests(spark, tmp_path):
    config = CallConfig(
        make_scripted_service(tmp_path / "sent"),
        str(tmp_path / "replies"),
        parallel_calls=32,
    )
    batches = config.send(
        build_requests(make_absent_students(spark, tmp_path, 200), batch_size=2)
    ).collect()
    assert len(batches) == len(read_recorded_requests(tmp_path / "sent")) == 100
    assert all(
        [item.student_id for item in batch["items"]] == batch.student_ids
        for batch in batches
    )


def test_service_jobs_share_cached_replies(spark, odd_dir, tmp_path):
    service = make_scripted_service(tmp_path / "sent")
    batches = send_draft_requests(
        spark, odd_dir, service, output_dir=str(tmp_path)
    ).collect()
    drafts_df = draft_with_service(spark, odd_dir, service, output_dir=str(tmp_path))
    assert (
        drafts_df.filter("generated_by = 'llm'").count()
        == sum(batch.answered for batch in batches)
        > 0
    )
    assert len(read_recorded_requests(tmp_path / "sent")) == len(batches)


def test_disabled_drafting_counts_one_fallback_per_at_risk_student(spark, tmp_path):
    _, usage = generate_drafts(
        make_absent_students(spark, tmp_path, 3), DEFAULT_TEMPLATES, COURSE_SETTINGS
    )
    assert usage == {
        "api_calls": 0,
        "input_tokens": 0,
        "output_tokens": 0,
        "fallbacks": 3,
    }


def test_merge_is_idempotent_even_when_interrupted(spark, odd_dir, tmp_path):
    student_count = merge_model_drafts(spark, odd_dir, output_dir=str(tmp_path)).count()
    with stopping_after("student_drafts"):
        merge_model_drafts(spark, odd_dir, output_dir=str(tmp_path))
    assert (
        spark.read.parquet(
            str(tmp_path / "student_drafts" / "data"), recursiveFileLookup=True
        ).count()
        == student_count
    )
    merged_df = merge_model_drafts(spark, odd_dir, output_dir=str(tmp_path))
    assert_same_rows(merged_df, run_reference_query("merge_model_drafts", odd_dir))


def test_each_wave_reads_only_its_own_partition(spark):
    requests_df = materialize(spark.range(300).selectExpr("STRING(id) AS request_id"))
    waves = [
        wave_df.select("request_id", input_file_name()).collect()
        for wave_df in split_into_waves(requests_df, 100)
    ]
    assert sorted(int(request_id) for wave in waves for request_id, _ in wave) == list(
        range(300)
    )
    assert len(waves) == 3 and all(
        f"/wave={i}/" in path for i in range(3) for _, path in waves[i]
    )


def test_transient_errors_are_retried_before_template_fallback(spark, tmp_path):
    def simulate_rate_limit(request):
        if request.number <= [0, 3, 5, 99][request.batch_no - 1]:
            raise ServiceError("rate_limit")
        return healthy_service(request)

    healthy_service = make_scripted_service(tmp_path / "sent")
    templates = [("CRITICAL", "Summary", "Template")]
    roster = [(i, f"S{i}", None, "C1") for i in range(4)]
    data_dir = write_tables(
        tmp_path / "in", student_metadata=roster, message_templates=templates
    )
    service = RetryingService(simulate_rate_limit, backoff=Backoff(first_pause=0.001))
    settings = replace(COURSE_SETTINGS, batch_size=1)
    batches = sorted(
        draft_with_retry_report(
            spark, data_dir, service, settings, str(tmp_path / "out")
        ).collect()
    )
    expected = [
        (1, 1, "ok", 0),
        (4, 1, "ok", 0),
        (6, 2, "ok", 0),
        (8, 2, "rate_limit", 1),
    ]
    assert [batch[2:6] for batch in batches] == expected
    drafts = sorted(spark.read.parquet(str(tmp_path / "out" / "drafts")).collect())
    assert [row.whatsapp_message for row in drafts] == ["Hello"] * 3 + ["Template"]


def test_reply_must_be_exactly_one_json_array(spark, tmp_path):
    block = '{"type": "tool_use", "input": {"students": []}}'
    expected_by_reply = {
        f" [{block}]\n": ("ok", 1),
        f'[{{"type": "text", "text": "a", "text": "b"}}, 7, null, {block}]': ("ok", 1),
        f'[{block}],"x":1': ("malformed_response", 0),
        f'[{block}],"closed":true}} junk': ("malformed_response", 0),
        f"[{block}]]": ("malformed_response", 0),
        f"[{block}], []": ("malformed_response", 0),
        f"[{block}]".replace('"', "'"): ("malformed_response", 0),
        block: ("malformed_response", 0),
        json.dumps([block]): ("malformed_response", 0),
        f"[{block.replace('[]', '[1]')}]": ("malformed_response", 1),
    }
    calls = [
        {"batch_id": n, "attempt": 1, "student_ids": ["S1"], "content": text}
        for n, text in enumerate(expected_by_reply)
    ]
    outcomes = sorted(
        call_outcomes(spark, write_tables(tmp_path, model_calls=calls)).collect()
    )
    assert [(batch.outcome, batch.api_calls) for batch in outcomes] == list(
        expected_by_reply.values()
    )


def test_custom_templates_accept_any_column_and_report_missing_values(spark):
    schema = "student_id string, risk_level string, student_name string, grade string, session_total_min double"
    rows = [
        ("1", "HIGH", " {grade}\n", "9", -0.5),
        ("2", "HIGH", None, None, 2.5),
        ("3", "CRITICAL"),
        ("4", "LOW"),
    ]
    templates = {
        "HIGH": Template(
            "{student_name}/{{grade}}/{session_total_min:.0f}/{grade}{grade}", None
        )
    }
    assert sorted(personalise(frame(spark, rows, schema), templates).collect()) == [
        ("1", "HIGH", " {grade}\n/{grade}/-0/99", None, []),
        ("2", "HIGH", "/{grade}/2/", None, ["grade", "student_name"]),
        ("3", "CRITICAL", None, None, []),
    ]


@pytest.mark.parametrize(
    "text", ["{nickname}", "{}", "open {grade", "closed }", "{grade:.1f}", "{grade!r}"]
)
def test_invalid_custom_template_raises_error_with_template_text(text):
    with pytest.raises(InvalidSettings) as exc_info:
        allow_any_column({"HIGH": Template("", text)})
    assert text in str(exc_info.value)


def test_missing_or_rejected_api_key_raises_authentication_error(monkeypatch):
    def raise_unauthorized(request, timeout):
        raise HTTPError("", 401, "", None, None)

    monkeypatch.setattr("urllib.request.urlopen", raise_unauthorized)
    for api_key in ("", "made-up-key"):
        monkeypatch.setenv("MODEL_KEY", api_key)
        with pytest.raises(AuthenticationError, match="MODEL_KEY"):
            ask(
                LanguageModelClient(
                    "https://model.example/messages", "some-model", "MODEL_KEY"
                ),
                "id",
                1,
                "[]",
            )


def test_language_model_client_posts_payload_and_parses_reply(monkeypatch):
    sent_requests = []
    content = [{"type": "tool_use", "input": {"students": []}}]

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        usage = {"input_tokens": 5, "output_tokens": 2}
        return io.StringIO(
            json.dumps({"content": content, "stop_reason": "tool_use", "usage": usage})
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    result = ask(
        LanguageModelClient(
            "https://model.example/messages", "some-model", "MODEL_KEY"
        ),
        "id",
        1,
        "[]",
    )
    assert result == (None, 1, None, json.dumps(content), "tool_use", 5, 2, [])
    assert json.loads(sent_requests[0].data)["messages"] == [
        {"role": "user", "content": "[]"}
    ]
    assert sent_requests[0].get_header("X-api-key") == "made-up-key"


@pytest.mark.parametrize(
    ("error", "kind"),
    [
        (HTTPError("", 429, "", None, None), "rate_limit"),
        (HTTPError("", 500, "", None, None), "server_error"),
        (HTTPError("", 400, "", None, None), "invalid_request"),
        (URLError(TimeoutError()), "timeout"),
        (URLError("no route"), "connection"),
    ],
)
def test_language_model_client_classifies_errors(monkeypatch, error, kind):
    def raise_error(request, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", raise_error)
    delays = []
    client = LanguageModelClient(
        "https://model.example/messages",
        "some-model",
        backoff=Backoff(wait=delays.append),
    )
    result = ask(client, "id", 1, "[]")
    assert result[:3] == (kind, 2, kind) and result.pauses == delays
    assert [delay / delays[0] for delay in delays] == [1, 2, 4, 1, 2, 4] * (
        kind != "invalid_request"
    )
