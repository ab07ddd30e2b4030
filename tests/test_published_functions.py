"""Permanent SQL functions: called from sessions that register nothing, they answer as the jobs do."""

from compare import diff, normalise, spark_rows

from enrichkit.plans import flights, invoices, places
from enrichkit.plans.sql_functions import publish, publish_functions, save_tables


def same(found, expected):
    found, expected = normalise(spark_rows(found)[1]), normalise(spark_rows(expected)[1])
    assert found == expected, diff(expected, found)


def test_every_request_is_answered_as_by_the_jobs(spark, data_root):
    base = f"{data_root}/odd"
    found = publish_functions(spark, base, "published")
    weather = ["request_id", "temperature_in_celsius", "precipitation_mm", "precipitation"]
    for job, prefix, columns in [
        (places.geocode_cep, "cep", ["request_id", "latitude", "longitude"]),
        (places.geocode_postal_mx, "mx", ["request_id", "latitude", "longitude"]),
        (places.forecast_weather, "forecast", weather), (places.historical_weather, "history", weather),
    ]:
        same(found.select("request_id", *[f"{prefix}_{c}" for c in columns[1:]]), job(spark, base).select(columns))

    later = spark.newSession()
    later.sql("USE published")
    search = "SELECT * FROM get_delayed_or_cancelled_flights('2024-01-01', '2024-01-31', 'SB\\\\GR', 'mmmx')"
    same(later.sql(search), flights.disrupted_flights(spark, base))
    later.read.parquet(f"{base}/invoice_docs.parquet").createOrReplaceTempView("docs")
    read = later.sql("SELECT f.* FROM docs d, LATERAL extract_features_nfe(d.document) f WHERE nome IS NOT NULL")
    names = {r["nome"] for r in invoices.extract_invoices(spark, base).where("nome IS NOT NULL").collect()}
    assert read.count() and {r["nome"] for r in read.collect()} <= names
    odd = later.sql("SELECT get_weather(1e300D, double('NaN'), 'x') w, get_coordinates_from_cep('') c").first()
    assert tuple(odd["w"]) == (25.0, 4.3, "yes") and odd["c"]["latitude"] is not None
    assert later.sql("DESCRIBE FUNCTION EXTENDED get_weather").count() > 1


def test_rebuilt_tables_take_effect_without_publishing_again(spark, data_root):
    count = "SELECT count(*) FROM get_delayed_or_cancelled_flights('2024-01-01', '2024-12-31', '%', '%')"
    save_tables(spark, f"{data_root}/odd", "rebuilt")
    publish(spark, "rebuilt")
    later = spark.newSession()
    later.sql("USE rebuilt")
    before = later.sql(count).first()[0]
    save_tables(spark, f"{data_root}/sf0.01", "rebuilt")
    assert 0 < before != later.sql(count).first()[0]
