"""The data lake: a directory of raw Parquet tables containing unprocessed API responses."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import configure
from millrace.sources.files import UNLIMITED_FILE_AGE
from millrace.storage import resolve_hadoop_path, is_folder, create_empty_df

# Raw tables shared by most domains: landed files from all feeds, and messages from all topics.
FILES_TABLE = "lake_files"
MESSAGES_TABLE = "topic_messages"

_PARQUET_MAGIC = b"PAR1"

SCHEMAS = {
    "ridership_hours": """
        transit_timestamp string, transit_mode string, station_complex_id string, station_complex string,
        borough string, payment_method string, fare_class_category string, ridership string,
        transfers string, latitude string, longitude string""",
    "traffic_counts": """
        requestid string, boro string, yr string, m string, d string, hh string, mm string, vol string,
        segmentid string, street string, direction string""",
    "weather_pulls": """
        pull_id bigint, feed string, fetched_at timestamp, latitude double, longitude double,
        hourly struct<
            time: array<string>, temperature_2m: array<double>, precipitation: array<double>,
            wind_speed_10m: array<double>, wind_gusts_10m: array<double>, weather_code: array<int>,
            pm2_5: array<double>, ozone: array<double>>""",
    "drug_reports": """
        safetyreportid bigint, receivedate string, occurcountry string, serious string,
        seriousnessdeath string, seriousnesslifethreatening string, seriousnesshospitalization string,
        seriousnessdisabling string, seriousnesscongenitalanomali string,
        primarysource struct<reportercountry: string, qualification: string>,
        patient struct<
            patientonsetage: string, patientagegroup: string, patientsex: string, patientweight: string,
            reaction: array<struct<reactionmeddrapt: string, reactionoutcome: string>>,
            drug: array<struct<
                drugcharacterization: string, medicinalproduct: string, drugindication: string,
                drugdosageform: string, activesubstance: struct<activesubstancename: string>,
                openfda: struct<product_ndc: array<string>>>>>""",
    "drug_files": "file_id bigint, file_path string, landed_at timestamp, body string",
    "transit_polls": "poll_id bigint, agency string, feed string, polled_at timestamp, body string",
    "sport_events": """
        record_id bigint, fetched_at timestamp, id_event string, str_event string, date_event string,
        str_time string, id_league string, str_league string, id_home_team string, str_home_team string,
        id_away_team string, str_away_team string, int_home_score string, int_away_score string,
        str_status string, str_venue string, str_sport string, str_description string""",
    "video_snapshots": """
        snapshot_id bigint, fetched_at timestamp, video_id string,
        snippet struct<
            channel_id: string, channel_title: string, title: string, description: string,
            published_at: string, tags: array<string>>,
        duration string,
        stats struct<view_count: string, like_count: string, dislike_count: string, comment_count: string>""",
    "video_comments": """
        comment_id string, video_id string, author string, comment_text string, published_at string,
        like_count bigint, reply_to_id string""",
    "trend_pulls": """
        pull_id bigint, fetched_at timestamp, kind string, related_event_id string, related_team_id string,
        body string""",
    MESSAGES_TABLE: "message_id bigint, topic string, publish_time timestamp, payload string",
    FILES_TABLE: "file_id bigint, feed string, landed_at timestamp, body string",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string""",
}


@dataclass(frozen=True)
class Lake:
    """Raw tables under ``root``, each stored as a ``<name>.parquet`` file or directory.

    A table may be partitioned by ``feed`` or ``topic`` to enable partition pruning.
    Creating an instance sets the session time zone to UTC.
    """

    spark: SparkSession
    root: str
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        configure(self.spark)

    def path(self, name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, *, skip_corrupt_files: bool = False) -> DataFrame:
        """Read a raw table with its declared schema."""
        reader = self.spark.read.schema(SCHEMAS[name]).option(
            "ignoreCorruptFiles", skip_corrupt_files
        )
        return reader.parquet(self.path(name))

    def corrupt_files(self, name: str) -> DataFrame:
        """Return the ``file_path`` of each file that yields no rows and lacks the trailing Parquet magic bytes."""
        table_df = self.table(name, skip_corrupt_files=True)
        paths_with_rows = {
            path
            for (path,) in table_df.select("_metadata.file_path").distinct().collect()
        }
        # Normalize local URIs, which inputFiles() and _metadata.file_path format differently.
        candidate_paths = {
            unquote(path.replace(":///", ":/")) for path in table_df.inputFiles()
        }
        candidate_paths -= {
            unquote(path.replace(":///", ":/")) for path in paths_with_rows
        }
        if not candidate_paths:
            return create_empty_df(self.spark, "file_path string")
        files_df = self.spark.read.load(sorted(candidate_paths), "binaryFile")
        return files_df.filter(~F.endswith("content", F.lit(_PARQUET_MAGIC))).select(
            F.col("path").alias("file_path")
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a raw table, reading at most ``files_per_batch`` new files per micro-batch."""
        stream_options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**stream_options)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        path = self.path(name)
        return reader.parquet(
            path if is_folder(self.spark, path) else f"{self.root}/{{{name}}}.parquet"
        )

    def is_partitioned_by(self, name: str, column: str) -> bool:
        """Return whether a raw table has partition directories for ``column``."""
        fs, partition_glob = resolve_hadoop_path(
            self.spark, f"{self.path(name)}/{column}=*"
        )
        return bool(fs.globStatus(partition_glob))


def read_raw_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read a raw table from the lake at ``lake_dir``."""
    return Lake(spark, lake_dir).table(name)
