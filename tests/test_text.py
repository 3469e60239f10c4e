from pyspark.sql import functions as F

from plantshift.functions.text import format_template


def test_format_template_matches_format_string(spark):
    df = spark.range(2).selectExpr("id", "if(id = 0, NULL, 'Crème 5%s') AS name")
    values = "name", F.col("id") + 1
    rows = df.select(
        format_template("%s: %s%\n", *values), F.format_string("%s: %d%%\n", *values)
    ).collect()
    assert (
        [actual for actual, _ in rows]
        == [expected for _, expected in rows]
        == ["null: 1%\n", "Crème 5%s: 2%\n"]
    )
