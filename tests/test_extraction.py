"""Tests for model inference: routing, failure isolation and adapters for external tools and services."""

import base64
import io
import json
import shutil
import subprocess
import threading
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from tests.support import (
    BROKEN_MODELS,
    CORRUPT_CONTENT,
    CallCountingModels,
    collect_by_key,
    create_df,
    list_file_names,
    collect_rows,
    collect_sql_rows,
)
from textmill import Models
from textmill.models import remote, stand_ins, tools
from textmill.models.stand_ins import STUB_MODELS
from textmill.operators.extraction import extract_text, run_inference
from textmill.plans.media import save_audio_tracks, save_texts
from textmill.queries import extraction
from textmill.queries.sql_parts import MEDIA_FILES
from textmill.schemas import BINARY
from textmill.session import using_settings


def media(spark, files):
    rows = [(name, Path(name).suffix, content) for name, content in files.items()]
    return create_df(
        spark, "volume_path string, file_type string, content binary", rows
    ).coalesce(1)


def texts(extracted_df):
    return collect_by_key(
        extracted_df, "volume_path", "extracted_text", "error_message"
    )


def write_fake_executable(folder, name, script):
    """Write an executable shell script that stubs an external tool, and return its path."""
    path = Path(folder, name)
    path.write_text(f"#!/bin/sh\n{script}\n")
    path.chmod(0o755)
    return str(path)


def constant_speech():
    return lambda content, file_type: "heard"


def test_calls_each_applicable_model_once_per_file(spark, tmp_path):
    call_counter = CallCountingModels(spark)
    files = {
        "a.pdf": b"x\ny",
        "b.png": b"",
        "c.mp3": b"x\ny",
        "d.mov": b"z",
        "e.avi": CORRUPT_CONTENT,
    }
    saved_df = save_texts(
        media(spark, files), call_counter.models, str(tmp_path / "texts")
    )
    assert saved_df.count() == 5
    assert texts(saved_df) == {
        "a.pdf": ("x\n\ny", None),
        "b.png": ("", None),
        "c.mp3": ("x\ny", None),
        "d.mov": ("z", None),
        "e.avi": (None, "corrupt payload"),
    }
    assert call_counter.calls == {"parser": 2, "extractor": 2, "speech": 3}
    assert "content" not in saved_df.columns


def test_long_text_is_not_truncated(spark):
    text = "line é\n" * 300_000
    extracted = texts(extract_text(media(spark, {"a.pdf": text.encode()}), STUB_MODELS))
    assert extracted == {"a.pdf": (text.replace("\n", "\n\n"), None)}


def test_speech_model_receives_extracted_audio(spark):
    def extract_audio(content, file_type):
        if not content:
            raise ValueError("no sound track")
        return content.upper() + file_type.encode()

    models = replace(STUB_MODELS, audio_extractor=lambda: extract_audio)
    extracted = texts(
        extract_text(media(spark, {"a.mp4": b"hi", "b.mov": b""}), models)
    )
    assert extracted == {"a.mp4": ("HI.mp4", None), "b.mov": (None, "no sound track")}


def test_invalid_model_output_fails_only_affected_file(spark):
    # Synthetic responses from a faulty parser.
    responses = {b"1": 7, b"2": "\ud800", b"3": '{"document":', b"4": "{}", b"5": None}
    media_df = media(spark, {f"{key.decode()}.pdf": key for key in responses})
    extracted = texts(
        extract_text(media_df, Models(parser=lambda: lambda key, _: responses[key]))
    )
    assert [extracted[f"{i}.pdf"][0] for i in range(1, 6)] == [None, None, None, "", ""]
    assert all((text is None) == bool(error) for text, error in extracted.values())


@pytest.mark.parametrize(
    ("models", "message"),
    [(BROKEN_MODELS, "no weights"), (Models(), "no speech model")],
)
def test_model_load_error_fails_job(spark, models, message):
    with pytest.raises(PythonException, match=message):
        extract_text(media(spark, {"a.mp3": b"x"}), models).collect()


def test_model_is_loaded_lazily_once_per_task(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return stand_ins.text_speech()

    media_df = media(spark, {f"{i}.mp3": b"x" for i in range(20)}).repartition(3)
    extract_text(
        media_df, replace(BROKEN_MODELS, speech=load_model, tasks=2, calls_per_task=3)
    ).collect()
    assert load_count.value == 2


def test_fail_on_error_propagates_model_errors(spark):
    with pytest.raises(PythonException, match="corrupt payload"):
        run_inference(
            media(spark, {"a.mp3": CORRUPT_CONTENT}),
            stand_ins.text_speech,
            fail_on_error=True,
        ).collect()


def test_calls_run_concurrently_and_stay_aligned_with_input_rows(spark):
    def load_model():
        barrier = threading.Barrier(3, timeout=20)
        return lambda content, file_type: (barrier.wait(), content.decode())[1]

    files = {f"{i}.mp3": f"{i}.mp3".encode() for i in range(30)}
    results_df = run_inference(media(spark, files), load_model, calls_per_task=3)
    assert collect_by_key(results_df, "volume_path", "result") == {
        name: name for name in files
    }


def test_large_results_stay_aligned_with_input_rows(spark):
    media_df = media(spark, {f"{letter}.mp4": letter.encode() for letter in "abcde"})
    results_df = run_inference(
        media_df, lambda: lambda content, _: content * 20_000_000, BINARY
    )
    tails_df = results_df.selectExpr(
        "volume_path", "string(substr(result, 20000000)) AS tail"
    )
    assert collect_by_key(tails_df, "volume_path", "tail") == {
        f"{letter}.mp4": letter for letter in "abcde"
    }


def test_wire_format(spark):
    def fake_endpoint(payload, file_type):
        words = base64.b64decode(payload, validate=True).decode().split()
        return json.dumps({"predictions": words})

    models = replace(STUB_MODELS, speech=lambda: fake_endpoint, wire_format=True)
    media_df = media(spark, {"a.mp3": b"first second " * 20, "b.mp4": b""})
    assert texts(extract_text(media_df, models)) == {
        "a.mp3": ("first", None),
        "b.mp4": ("", None),
    }


def test_queries_use_model_from_session_config(spark, data_root):
    with using_settings(
        spark, {"spark.textmill.speech": f"{__name__}:constant_speech"}
    ):
        result = extraction.transcribe_audio_with_model(
            spark, str(data_root / "sf0.001")
        )
    assert set(collect_rows(result, "extracted_text")) == {("heard",)}


def test_configured_model_disables_stub_fallback(spark, data_root):
    with using_settings(
        spark, {"spark.textmill.speech": f"{__name__}:constant_speech"}
    ):
        with pytest.raises(PythonException, match="no audio extractor"):
            extraction.transcribe_video_with_model(spark, str(data_root / "sf0.001"))


def test_saved_tracks_contain_extracted_bytes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = extraction.extract_audio_tracks(spark, data_dir)
    tracks = collect_by_key(result, "path", "track_path", "track_bytes")
    videos = collect_sql_rows(
        data_dir, f"SELECT path, content FROM {MEDIA_FILES} WHERE route = 'video'"
    )
    assert {
        path: (Path(track_path).read_bytes(), size)
        for path, (track_path, size) in tracks.items()
    } == {path: (content, len(content)) for path, content in videos}


def test_tool_error_or_timeout_fails_only_affected_file(spark, tmp_path):
    script = """case "$(cat /dev/stdin)" in
        bad) echo 'no audio stream' >&2; exit 3 ;;
        slow) exec sleep 60 ;;
        *) cat /dev/stdin; echo " $*" ;;
    esac"""
    program = write_fake_executable(tmp_path, "ffmpeg", script)
    models = Models(
        audio_extractor=partial(tools.ffmpeg_audio, program, timedelta(seconds=1))
    )
    media_df = media(spark, {"a.mp4": b"good", "b.mov": b"bad", "c.avi": b"slow"})
    tracks_df = save_audio_tracks(media_df, models, str(tmp_path / "tracks"))
    assert collect_by_key(tracks_df, "volume_path", "error_message") == {
        "a.mp4": None,
        "b.mov": "ffmpeg exited with status 3: no audio stream",
        "c.avi": "ffmpeg timed out after 1 seconds",
    }
    [filename] = list_file_names(tmp_path / "tracks")
    output = Path(tmp_path, "tracks", filename).read_text()
    assert output.startswith("good ") and "-vn -acodec libmp3lame -q:a 2" in output


def test_missing_tool_raises_on_load():
    with pytest.raises(FileNotFoundError, match="not installed"):
        tools.ffmpeg_audio("no-such-program")


@pytest.mark.skipif(shutil.which("ffmpeg") is None, reason="ffmpeg is not installed")
def test_real_ffmpeg_produces_mp3(tmp_path):
    video_path = tmp_path / "tone.mp4"
    input_args = ["-f", "lavfi", "-i", "sine=d=1", "-f", "lavfi", "-i", "color=d=1"]
    subprocess.run(
        ["ffmpeg", "-nostdin", *input_args, video_path], check=True, capture_output=True
    )
    assert tools.ffmpeg_audio()(video_path.read_bytes(), ".mp4").startswith(b"ID3")


def test_ocr_parser_selects_tool_by_file_type(spark, tmp_path):
    pdf_program = write_fake_executable(
        tmp_path, "pdf", r"printf 'one\ntwo\n\nthree\n\ffour\n\f'"
    )
    image_program = write_fake_executable(tmp_path, "ocr", "cat")
    models = Models(parser=partial(tools.ocr_parser, pdf_program, image_program))
    assert texts(
        extract_text(media(spark, {"a.pdf": b"", "b.png": b"seen"}), models)
    ) == {
        "a.pdf": ("one\ntwo\n\nthree\n\nfour", None),
        "b.png": ("seen", None),
    }


@pytest.mark.parametrize(
    ("statuses", "calls", "succeeds"),
    [([503, 429], 3, True), ([400], 1, False), ([503] * 9, 3, False)],
)
def test_retries_only_transient_http_errors(monkeypatch, statuses, calls, succeeds):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) <= len(statuses):
            raise HTTPError(
                request.full_url, statuses[len(requests) - 1], "refused", {}, None
            )
        return io.BytesIO(b'{"predictions":["hi"]}')

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    model = remote.create_remote_speech_model(
        "https://speech.invalid/score",
        lambda: {"Authorization": "Bearer none"},
        pauses=(0, 0),
    )
    if succeeds:
        assert model("QQ==", ".mp3") == '{"predictions":["hi"]}'
    else:
        with pytest.raises(HTTPError):
            model("QQ==", ".mp3")
    assert len(requests) == calls
    assert json.loads(requests[-1].data) == {"dataframe_records": ["QQ=="]}
    assert requests[-1].get_header("Authorization") == "Bearer none"
