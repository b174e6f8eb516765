import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from tenderlake.plans.repair import deduplicate_keys
from tenderlake.sources.documents import export_documents, read_documents
from tenderlake.sources.tables import DuplicateKeyError, NoticeTable
from tenderlake.sources.versions import VersionedFolder
from tenderlake.sources.workspace import make_temp_path, staged
from tests.building import FOOD, contents, notice, collect_sorted_rows, stored


def test_uncommitted_version_is_ignored_and_left_on_disk(spark, output):
    folder = VersionedFolder(spark, output)
    folder.save(spark.range(1))

    def write_then_fail(path):
        spark.range(2).write.parquet(path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        folder.publish(write_then_fail)
    assert folder.read().count() == 1
    folder.save(spark.range(3))
    assert folder.read().count() == 3
    assert len(list(Path(output).iterdir())) == 3


def test_read_all_uses_latest_version_of_each_run(spark, output):
    folder = VersionedFolder(spark, output)
    for size, run in [(1, "first"), (10, "second"), (100, "second")]:
        folder.save(spark.range(size), run)
    assert folder.read_all(spark.range(0).schema).count() == 101


def test_missing_versions_and_unsafe_names_raise_errors(spark, output):
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, output).read()
    with pytest.raises(ValueError, match="run name"):
        VersionedFolder(spark, output).save(spark.range(1), "../elsewhere")
    with pytest.raises(ValueError, match="needs a path"):
        VersionedFolder(spark, "")
    with pytest.raises(ValueError, match="as a pattern"):
        VersionedFolder(spark, f"{output}[1]")


def dated(key, month, text=None):
    return notice(key, text, data_publicacao=month and f"2026-{month}-01")


def test_upsert_rewrites_only_files_with_matching_keys(spark, output):
    seed = stored(
        spark, dated("A", "01"), dated("B", "01"), dated("C", "02"), dated(None, None)
    )
    table = NoticeTable(spark, output, seed)
    keys_per_commit = []
    for change in [
        dated("D", "03"),
        dated("A", "04", "moved"),
        dated(None, "02", "dated"),
    ]:
        table.upsert(stored(spark, change))
        keys_per_commit.append(
            [
                key
                for (key,) in collect_sorted_rows(
                    table.commits.read(), "numero_controle"
                )
            ]
        )
    assert keys_per_commit == [[None, "A", "B", "C", "D"], ["A", "B"], [None]]
    assert collect_sorted_rows(
        NoticeTable(spark, output).read(), "numero_controle", "objeto_compra"
    ) == [
        (None, "dated"),
        ("A", "moved"),
        ("B", None),
        ("C", None),
        ("D", None),
    ]
    first_commit_path = table.commits.versions()[0].path
    folders = [str(Path(file).parent) for file in table.superseded_paths()]
    assert folders == [
        f"{first_commit_path}/month={month}" for month in ("2026-01", "unknown")
    ]


def test_audit_columns_are_preserved_across_twenty_commits(spark, output):
    table = NoticeTable(spark, output)
    table.upsert(stored(spark, notice("A")).withColumn("note", lit("checked")))
    for i in range(20):
        table.upsert(stored(spark, notice(f"K{i}")))
    annotated_df = table.read(note=StringType()).dropna(subset="note")
    assert collect_sorted_rows(annotated_df, "numero_controle", "note") == [
        ("A", "checked")
    ]
    assert table.read().count() == 21


def test_read_snapshot_is_isolated_from_later_commits(spark, output):
    table = NoticeTable(spark, output)
    assert table.read().isEmpty()
    table.upsert(stored(spark, notice("A", "old")))
    snapshot_df = table.read()
    table.replace(stored(spark, notice("A", "new")))
    assert contents(snapshot_df) == [("A", "old", None)]


def test_seed_is_ignored_after_first_commit(spark, output):
    seeded_table = NoticeTable(spark, output, stored(spark, notice("seed")))
    assert collect_sorted_rows(
        seeded_table.read(note=StringType()), "numero_controle", "note"
    ) == [("seed", None)]
    NoticeTable(spark, output).upsert(stored(spark, notice("A")))
    seeded_table.upsert(stored(spark, notice("B")))
    assert collect_sorted_rows(seeded_table.read(), "numero_controle") == [
        ("A",),
        ("B",),
    ]


def test_table_rejects_path_containing_plain_parquet(spark, output):
    stored(spark, notice("A")).write.parquet(output)
    for path in (output, str(next(Path(output).glob("part-*")))):
        with pytest.raises(ValueError, match="in use"):
            NoticeTable(spark, path)


@pytest.mark.parametrize("key", ["A", None])
def test_duplicate_keys_are_detected_after_labelling_commit(spark, output, key):
    table = NoticeTable(
        spark, output, stored(spark, notice(key), notice(key), notice("a"))
    )
    table.upsert(stored(spark, notice("a", label=FOOD)), unique=True)
    with pytest.raises(DuplicateKeyError, match=f"{key!r}: 2"):
        NoticeTable(spark, output).require_unique_keys()


def test_deduplication_keeps_one_row_per_key_and_quarantines_duplicates(
    spark, tmp_path, output
):
    null_key_notices = [notice(None, f"text {i}", processo=str(i)) for i in range(50)]
    notices = stored(
        spark,
        notice("A", "old", FOOD),
        notice("A", "new"),
        notice(" A"),
        *null_key_notices,
    )
    table = NoticeTable(spark, str(tmp_path / "notices"))
    for _ in range(2):
        result = deduplicate_keys(notices, table, output)
    assert contents(table.read()) == [
        (None, "text 49", None),
        (" A", None, None),
        ("A", "new", None),
    ]
    assert collect_sorted_rows(result.summary) == [(3, 50)]
    assert collect_sorted_rows(result.rows, *notices.columns) == collect_sorted_rows(
        notices
    )
    assert VersionedFolder(spark, output, "set_aside").read().count() == 50
    assert table.has_unique_keys()
    assert collect_sorted_rows(
        deduplicate_keys(result.kept, table, output).summary
    ) == [(3, 0)]
    with pytest.raises(ValueError, match="store ids"):
        deduplicate_keys(notices.union(notices), table, output)


def test_documents_keep_nulls_omit_missing_labels_and_supersede_older_exports(
    spark, output
):
    notices = stored(
        spark,
        notice("A", "pão\n😀", FOOD, data_publicacao="2026-03-01"),
        notice("B", None),
    )
    export_documents(notices, output)
    folder = Path(export_documents(notices, output))
    documents = {
        file.parent.name: json.loads(line)
        for file in folder.glob("*/part-*")
        for line in file.read_text("utf-8").splitlines()
    }
    march_doc = documents["publication_month=2026-03"]
    undated_doc = documents["publication_month=unknown"]
    assert (march_doc["objeto_compra"], march_doc["segmento_mei"]) == ("pão\n😀", FOOD)
    assert (
        undated_doc["objeto_compra"] is None
        and undated_doc["orgao_entidade"]["cnpj"] is None
    )
    assert not {"segmento_mei", "store_id"} & set(undated_doc)
    assert contents(read_documents(spark, output)) == contents(notices)


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_temp_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_temp_path_does_not_require_checkpoint_dir_in_local_mode(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    folder = make_temp_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
    spark.range(3).write.parquet(folder)
    assert Path(folder).is_absolute() and spark.read.parquet(folder).count() == 3
