"""End-to-end CLI tests, from initialising a store to purging documents."""

import pytest

from tests.support import collect_by_key, list_file_names, write_files
from textmill import open_store
from textmill.cli import main


def test_store_lifecycle_via_cli(spark, tmp_path, capsys, caplog):
    root = str(tmp_path / "store")
    inbox = str(tmp_path / "inbox")
    main(["init", root])
    write_files(inbox, {"scan.pdf": b"a\nb"})
    write_files(f"{root}/files", {"meeting.mp3": b"minutes"})

    main(["ingest", root, "--inbox", inbox, "--stand-ins"])
    main(["watch", root, "--inbox", inbox, "--stand-ins"])
    main(["backfill", root, "--stand-ins"])
    assert "pending=1, inserted=1" in caplog.text

    main(["list", root, "--output", str(tmp_path / "page")])
    page_df = spark.read.parquet(str(tmp_path / "page"))
    assert collect_by_key(page_df, "filename", "content_length") == {
        "scan.pdf": 4,
        "meeting.mp3": 7,
    }
    main(["get", root, "--ids", "meeting", "--any-id"])
    assert "minutes" in capsys.readouterr().out

    main(
        [
            "purge",
            root,
            "--ids",
            "meeting",
            "--any-id",
            "--remover",
            "tests.support:remove_files",
        ]
    )
    assert (
        open_store(spark, root).documents.read().count()
        == len(list_file_names(f"{root}/files"))
        == 1
    )


def test_stub_models_require_explicit_opt_in(spark, tmp_path, data_root):
    with pytest.raises(Exception, match="no audio extractor was given"):
        main(["query", "extract_audio_tracks", str(data_root / "sf0.001")])
    write_files(tmp_path, {"files/a.mp3": b"x"})
    with pytest.raises(Exception, match="no speech model was given"):
        main(["backfill", str(tmp_path)])


def test_sweep_of_missing_store_fails_without_side_effects(spark, tmp_path):
    write_files(tmp_path, {"a.pdf": b"x"})
    mistyped_root = str(tmp_path / "stroe")
    remover = "tests.support:remove_files"
    with pytest.raises(FileNotFoundError, match="no store"):
        main(["sweep", mistyped_root, "--folder", str(tmp_path), "--remover", remover])
    assert list_file_names(tmp_path) == ["a.pdf"]


def test_runs_query_by_name(spark, data_root, capsys):
    main(["query", "dashboard_counts", str(data_root / "sf0.001")])
    assert "any_processing" in capsys.readouterr().out
