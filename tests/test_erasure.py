"""Cleaned copies hold no deleted account, and cleaning them again changes nothing."""

from citaflow.jobs.erasure import ACCOUNT_COLUMNS, CLEANED, erase_accounts, erase_deleted_accounts_job
from citaflow.sources.tables import read_table
from tests.helpers import scale_dir, spark_rows


def test_cleaned_copies(spark):
    report = {row.table_name: row for row in erase_deleted_accounts_job(spark, scale_dir("odd")).collect()}
    users = read_table(spark, scale_dir("odd"), "portal_users")
    deleted = {row.id for row in users.where("is_deleted = 1").collect()}
    assert deleted and report["service_requests"].removed == 0
    gone = spark.createDataFrame([(number,) for number in deleted], "id long")
    for name, (owner, references) in ACCOUNT_COLUMNS.items():
        before, after = read_table(spark, scale_dir("odd"), name), spark.table(f"{CLEANED}.{name}")
        assert after.columns == before.columns
        assert after.count() == report[name].rows_before - report[name].removed
        for column in filter(None, (owner, *references)):
            assert not deleted & {row[0] for row in after.select(column).distinct().collect()}
        again = erase_accounts(after, gone, owner, references)
        assert again.where("removed OR cleared").count() == 0
        assert spark_rows(again.drop("removed", "cleared")) == spark_rows(after)
