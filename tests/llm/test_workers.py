from duebook.llm import workers
from duebook.sources.filesystem import Location
from duebook.sources.scratch import short_lived_folders, create_work_folder


def test_package_archive_remains_available_to_new_executors_after_cleanup(
    spark, monkeypatch
):
    archives = []
    monkeypatch.setattr(workers, "_supplied_applications", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", archives.append)
    with short_lived_folders():
        temp_dir = create_work_folder(spark, "step")
        workers.ship_package(spark)
    assert not Location(spark, temp_dir).exists()
    assert [Location(spark, archive).exists() for archive in archives] == [True]
