"""Source options: broker subscriptions, topic patterns and spreading of few-split inputs."""

from pyspark.sql import functions as F

from tidewater.sources.changes import ChangeSource, _kafka_options, _subscribe, read_messages, topic_matches


class _Reader:
    def __init__(self):
        self.options = {}

    def option(self, key, value):
        self.options[key] = value
        return self


def test_broker_subscription_options():
    assert _subscribe(_Reader(), ["a", "b"], None).options == {"subscribe": "a,b"}
    assert _subscribe(_Reader(), None, None).options == {"subscribePattern": "debezium.public.*"}
    source = ChangeSource(kafka_options={"kafka.bootstrap.servers": "broker:9092"}, min_partitions=64)
    assert _kafka_options(source) == {"kafka.bootstrap.servers": "broker:9092", "minPartitions": "64"}


def test_topic_pattern_is_a_full_match(spark):
    topics = ["debezium.public.orders", "debezium.public.x", "__debezium-heartbeat.debezium", "xdebezium.public.a",
              "debeziumXpublicYorders"]
    df = spark.createDataFrame([(t,) for t in topics], "topic STRING")
    assert sorted(r[0] for r in df.where(topic_matches()).collect()) == [
        "debezium.public.orders", "debezium.public.x", "debeziumXpublicYorders"]


def test_few_split_input_is_spread(spark, sf_small):
    source = ChangeSource(folder=sf_small, file_glob="change_log.parquet", min_partitions=6)
    spread = read_messages(spark, source)
    assert spread.rdd.getNumPartitions() == 6
    plain = read_messages(spark, ChangeSource(folder=sf_small, file_glob="change_log.parquet"))
    assert plain.count() == spread.count() == plain.where(F.col("topic").isNotNull()).count()


def test_lake_filter_select_reaches_the_scan(spark, tmp_path):
    from tidewater.sources import lake
    path = str(tmp_path / "silver")
    df = spark.createDataFrame([("1", "7", "2"), ("2", "8", "3")], "order_id STRING, customer_id STRING, quantity STRING")
    lake.write_table(df, path)
    lake.write_table(df, path)
    picked = lake.filter_select(spark, path, F.col("customer_id") == "7", ["order_id"])
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,7)]" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string>" in plan
    assert [r[0] for r in picked.collect()] == ["1"]
    grouped = lake.group_by(spark, path, ["customer_id"], [F.count(F.lit(1)).alias("n")])
    assert sorted(map(tuple, grouped.collect())) == [("7", 1), ("8", 1)]


def test_object_store_settings_and_layout():
    from tidewater.session import lake_layout, object_store_conf
    conf = object_store_conf("http://store:9000", "made-up-key", "made-up-secret")  # made up for the test
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert lake_layout() == {"bronze_orders": "s3a://lake/bronze/orders.csv",
                             "silver_orders": "s3a://lake/silver/orders_delta"}


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._checkpoint = checkpoint

    def getCheckpointDir(self):
        return self._checkpoint


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    """A stand-in session object for checks that only look at the master and settings."""

    def __init__(self, master, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf()
