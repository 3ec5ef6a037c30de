from newsift.operators.lookup import LookupTable
from newsift.session import create_small_dataframe


def test_salted_join_supports_nested_map_columns(spark, no_broadcasts):
    lookup = LookupTable.measured(
        create_small_dataframe(spark, [(1, "one")], "id long, word string"), "id"
    )
    df = spark.range(3).selectExpr("id", "struct(map('n', id) AS tags) AS extra")
    assert not lookup.may_broadcast
    joined_rows = lookup.attach(df).selectExpr("extra.tags['n']", "word").collect()
    assert dict(joined_rows) == {0: None, 1: "one", 2: None}
