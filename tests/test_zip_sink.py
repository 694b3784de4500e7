import pytest

from thermatlas.sources.archives import list_archives, list_target_archives
from thermatlas.sources.staging import stage_content
from thermatlas.sources.zip_sink import ZipArchiveSink, write_zips


@pytest.fixture
def parts(spark, tmp_path):
    files_df = spark.range(12).selectExpr(
        "id % 3 || '.zip' AS archive",
        "id || '.csv' AS member",
        "binary(string(id)) AS content",
    )
    staged_df = stage_content(files_df, f"file:{tmp_path}/staged").selectExpr(
        "archive", "member", "'' AS comment", "staged"
    )
    return staged_df.repartition(4, "archive").sortWithinPartitions("archive", "member")


def read_files(folder) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in folder.iterdir()}


def test_data_source_and_write_zips_produce_identical_archives(spark, parts, tmp_path):
    spark.dataSource.register(ZipArchiveSink)
    parts.write.save(
        f"file:{tmp_path}/registered", ZipArchiveSink.name(), "append", header="head"
    )
    write_zips(parts, f"file:{tmp_path}/plain", header="head")
    assert read_files(tmp_path / "plain") == read_files(tmp_path / "registered")
    assert sorted(read_files(tmp_path / "plain")) == ["0.zip", "1.zip", "2.zip"]


def test_missing_target_directory_is_created_and_listed_as_empty(spark, tmp_path):
    archives_df = list_target_archives(spark, str(tmp_path / "new"))
    assert (
        archives_df.isEmpty()
        and archives_df.dtypes == list_archives(spark, str(tmp_path / "new")).dtypes
    )
    (tmp_path / "new" / "2022_0_3_data.zip").touch()
    assert list_target_archives(spark, str(tmp_path / "new")).first().version == 3
