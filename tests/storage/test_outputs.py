from types import SimpleNamespace

import pytest

from tallyhouse.storage import files, scratch
from tallyhouse.storage.outputs import new_run, read_output
from tests.support import collect_sorted_rows


def publish(spark, output_dir, value: int, then_stop: bool = False) -> None:
    with new_run(spark, str(output_dir), "job") as run:
        run.write("first", spark.range(value, value + 1))
        if then_stop:
            raise InterruptedError
        run.write("second", spark.range(value, value + 1))


def read_published_values(spark, output_dir) -> list[int]:
    return [
        read_output(spark, str(output_dir), "job", table).first().id
        for table in ("first", "second")
    ]


def test_run_replaces_all_tables_atomically(spark, tmp_path):
    publish(spark, tmp_path, 1)
    with pytest.raises(InterruptedError):
        publish(spark, tmp_path, 2, then_stop=True)
    assert read_published_values(spark, tmp_path) == [1, 1]

    publish(spark, tmp_path, 3)
    assert read_published_values(spark, tmp_path) == [3, 3]
    assert collect_sorted_rows(read_output(spark, str(tmp_path), "job", "first")) == [
        (3,)
    ]


def test_run_preserves_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "job" / "first" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("mine")
    publish(spark, tmp_path, 1)
    assert notes_path.read_text() == "mine"


def test_read_before_first_run_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete run"):
        read_published_values(spark, tmp_path)


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_never_falls_back_to_local_folder():
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch.get_shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn"))


def test_temp_folder_is_deleted_on_exit_and_existing_folder_is_rejected(
    spark, tmp_path
):
    with scratch.scoped_scratch_folder(spark, "test") as folder:
        files.create_empty_file(spark, files.join_path(folder, "file"))
    assert not files.exists(spark, folder)
    with pytest.raises(FileExistsError), files.created_for_block(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()
