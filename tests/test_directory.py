from sparkworks.plans import users
from sparkworks.sources.folders import matching

from .sqlcheck import assert_same, duck


def test_directory_matches_sql(spark, base, odd):
    for folder in (base, odd):
        rows = assert_same(users.user_directory(spark, folder), duck(folder), users.USER_DIRECTORY_SQL)
        assert sum(r[-1] for r in rows) == duck(folder).execute(
            f"SELECT count(*) FROM ({users.USER_PROFILE_LOAD_SQL})").fetchone()[0]


def test_folders_load_in_any_order_and_again(spark, odd, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    payloads = spark.read.parquet(f"{odd}/user_payloads.parquet")
    users.land_responses(payloads, landing)
    days = matching(spark, f"{landing}/day=*")
    for folder in [*days[::-1], *days[1:3]]:
        users.load_day(spark, folder, out)
    assert_same(users.read_directory(spark, out), duck(odd), users.USER_DIRECTORY_SQL)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert "password" not in spark.read.parquet(f"{out}/sightings").schema.simpleString()
    assert rejects.count() + users.read_directory(spark, out).agg({"responses": "sum"}).first()[0] == payloads.count()


def test_second_load_appends_to_the_same_table(spark, odd):
    first = users.user_profile_load(spark, odd).count()
    before = spark.table("users").count()
    users.user_profile_load(spark, odd)
    assert spark.table("users").count() == before + first
