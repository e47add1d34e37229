"""SparkSession setup for the CLI. Library functions accept any session."""

from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or the cluster defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "citelapse") -> SparkSession:
    """Get or create a session. The caller configures master, memory and checkpoint directory."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
