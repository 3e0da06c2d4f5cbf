"""Hold scoring requests until their prediction cutoff, then emit them with the weather known by then.

Requests and weather reports are read as streams in one query, so one checkpoint
covers both.  Their rows may come in any order, also long after they were due, so
a watermark, which drops late rows, can't be used.  Instead, each micro-batch
adds its rows to two stored tables.  The latest ``received_at`` seen so far is the
time of the feed; requests whose cutoff it has passed are emitted.  A report that
turns up late emits the requests of its airport and date again, and readers take
the newest row of each request.  So the result depends on what has come, not on when.

Everything a micro-batch writes is in folders named by its number, which a replay
after a stop overwrites.  A micro-batch reads only the months that it can change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions import cutoff_timestamp
from flightlake.operators.asof import known_observations, weather_asof
from flightlake.operators.weather import clean_weather
from flightlake.plans.upcoming_jobs import prepare_inference, scorable
from flightlake.schema import WEATHER_FEATURES, WEATHER_MEASURES, WEATHER_SCHEMA
from flightlake.session import new_run_dir, table_path
from flightlake.sources.lake import write_partitioned
from flightlake.sources.versions import Marks
from flightlake.streaming.feed import REQUEST_SCHEMA, stream_path

REPORT_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("airport", "observation_date", "observation_timestamp", *WEATHER_MEASURES, "provider")]
    + [T.StructField("received_at", T.TimestampNTZType())]
)
HELD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("sched_dep_minute", T.IntegerType()),
        T.StructField("cutoff_ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
BATCH = T.StructField("batch", T.LongType())
RESULT_SCHEMA = T.StructType(
    [f for f in HELD_SCHEMA.fields if f.name not in ("received_at", "year", "month")]
    + [T.StructField("weather_observation_ts", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_FEATURES]
)


def held_requests(requests: DataFrame) -> DataFrame:
    """Scorable requests with their cutoff; the others are dropped."""
    prepared = scorable(prepare_inference(requests, keep=["request_id", "received_at"]))
    return prepared.withColumns(
        {"cutoff_ts": cutoff_timestamp("flight_date", "sched_dep_minute"), "year": F.year("flight_date"), "month": F.month("flight_date")}
    ).select(*HELD_SCHEMA.fieldNames())


def with_known_weather(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Each request with the newest weather that had arrived by its cutoff."""
    joined = weather_asof(requests, known_observations(reports), carry=["observed_at"])
    return joined.withColumn("weather_observation_ts", F.col("weather_observed_at")).select(*RESULT_SCHEMA.fieldNames())


class CutoffWeather:
    """The stored requests, reports and results of one feed under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.clock = Marks(spark, f"{path}/clock")

    def _stored(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schema.fields, BATCH])).parquet(f"{self.path}/{name}")

    def time_before(self, batch: int | None = None) -> dt.datetime:
        """The time that the feed had reached before a micro-batch, or has reached by now."""
        for number in reversed(self.clock.numbers()):
            if (batch is None or number < batch) and (record := self.clock.read(number)) is not None:
                return dt.datetime.fromisoformat(record["time"])
        return dt.datetime.min.replace(year=1900)

    def take(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a micro-batch and emit the requests that are due or have new weather."""
        rows = rows.persist()
        write_partitioned(rows.where("request IS NOT NULL").select("request.*"), f"{self.path}/requests/batch={batch}")
        write_partitioned(rows.where("report IS NOT NULL").select("report.*"), f"{self.path}/reports/batch={batch}")
        arrived = rows.agg(F.max(F.coalesce("request.received_at", "report.received_at"))).first()[0]
        months = [r[0] for r in rows.select(F.coalesce(month_number("request."), month_number("report."))).distinct().collect()]
        rows.unpersist()
        before = self.time_before(batch)
        time = max(before, arrived or before)

        # Flights depart up to a day after the date of their cutoff.
        last = time + dt.timedelta(days=1)
        passed = month_number().between(before.year * 12 + before.month, last.year * 12 + last.month)
        touched = passed | month_number().isin(months)
        requests = self._stored("requests", HELD_SCHEMA).where(touched)
        reports = self._stored("reports", WEATHER_SCHEMA).where(touched)
        moment = F.lit(before).cast("timestamp_ntz")
        late = reports.where((F.col("batch") == batch) & (F.greatest("observation_timestamp", "received_at") <= moment))
        late = late.select(F.col("airport").alias("origin"), F.col("observation_date").alias("flight_date"), F.lit(True).alias("_late")).distinct()
        news = (F.col("batch") == batch) | (F.col("cutoff_ts") > moment) | F.col("_late").isNotNull()
        due = requests.where(F.col("cutoff_ts") <= F.lit(time).cast("timestamp_ntz")).join(late, ["origin", "flight_date"], "left").where(news)
        with_known_weather(due, reports).write.mode("overwrite").parquet(f"{self.path}/emitted/batch={batch}")
        self.clock.create(batch, {"time": time.isoformat()})

    def emitted(self) -> DataFrame:
        """The newest row of each request whose cutoff has passed."""
        rows = self._stored("emitted", RESULT_SCHEMA)
        newest = rows.groupBy("request_id").agg(F.max_by(F.struct(*RESULT_SCHEMA.fieldNames()), "batch").alias("_r"))
        return newest.select("_r.*")

    def pending(self) -> DataFrame:
        """Requests that are still held, with the weather that is known so far."""
        held = self._stored("requests", HELD_SCHEMA).where(F.col("cutoff_ts") > F.lit(self.time_before()).cast("timestamp_ntz"))
        return with_known_weather(held, self._stored("reports", WEATHER_SCHEMA))


def month_number(prefix: str = "") -> Column:
    """Months counted through the years."""
    return F.col(f"{prefix}year") * 12 + F.col(f"{prefix}month")


def start_cutoff_weather(spark: SparkSession, requests_path: str, reports_path: str, path: str,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Start the query over both feeds; its progress and results are kept under ``path``. Returns the StreamingQuery."""

    def feed(schema: T.StructType, source: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(stream_path(source))

    requests = held_requests(feed(REQUEST_SCHEMA, requests_path)).select(F.struct("*").alias("request"))
    reports = clean_weather(feed(REPORT_SCHEMA, reports_path)).select(F.struct("*").alias("report"))
    both = requests.unionByName(reports, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(CutoffWeather(spark, path).take).option("checkpointLocation", f"{path}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_weather_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorable request with the weather that had arrived two hours before departure.

    The feeds are read to their end; requests that were still held then get the
    weather known by that time.
    """
    path = new_run_dir(spark, "cutoff-weather")
    start_cutoff_weather(spark, table_path(data_dir, "upcoming_flights"), table_path(data_dir, "weather_reports"), path).awaitTermination()
    feed = CutoffWeather(spark, path)
    return feed.emitted().unionByName(feed.pending())
