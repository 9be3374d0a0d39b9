"""Helpers for building small test inputs and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path
from uuid import UUID, uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textmill import Models, schemas
from textmill.models import stand_ins
from textmill.session import using_settings
from textmill.sources.export import TABLE_SCHEMAS

NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)

# Synthetic test data: invalid UTF-8, which the stub models treat as a corrupt payload.
CORRUPT_CONTENT = b"\xff\xfe damaged"


def at(seconds):
    """Return NOW offset by the given number of seconds."""
    return NOW + timedelta(seconds=seconds)


def make_uuid(number):
    return str(UUID(int=number))


def make_document_row(document_id, path, status="completed", text="text", **overrides):
    """Build a row for the documents table."""
    filename = path and path.rpartition("/")[2]
    return {
        "document_id": document_id,
        "filename": filename,
        "file_type": filename and f".{filename.rpartition('.')[2].lower()}",
        "upload_timestamp": at(-86400),
        "volume_path": path,
        "parsed_content": text,
        "parse_status": status,
        "parse_metadata": "",
        **overrides,
    }


def make_upload_row(upload_id, filename, content=b"words", size=None, seconds=-60):
    return (
        upload_id,
        at(seconds),
        filename,
        len(content) if size is None else size,
        content,
    )


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dictionaries."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def ids(spark, *values):
    return create_df(spark, "document_id string", [(value,) for value in values])


def populate_store(store, rows=(), files=None):
    """Append rows to the store's documents table and write files to its folder."""
    if rows:
        store.documents.append(create_df(store.spark, schemas.DOCUMENTS, rows))
    write_files(store.folder, files or {})


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def list_file_names(folder):
    return sorted(os.listdir(folder))


def remove_files(files):
    """Delete the listed files on the driver. This remover callback only suits small test inputs."""
    for row in files.collect():
        with suppress(FileNotFoundError):
            os.remove(row.location)


def overwrite(writer, location):
    """Write Parquet in overwrite mode, replacing the output of any previous run."""
    writer.mode("overwrite").parquet(location)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


def collect_by_key(df, key, *columns):
    """Collect a DataFrame into a dictionary indexed by the key column, which must be unique."""
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def outcomes(df, key="document_id"):
    return collect_by_key(df, key, "parse_status", "parsed_content", "parse_metadata")


def run_sql(data_dir, sql):
    """Run a DuckDB query over an export and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df, data_dir, sql, ignored_columns=()):
    """Assert that column names, types and rows match the DuckDB result. Ignored columns need only exist."""
    actual = df.drop(*ignored_columns).toArrow()
    expected = run_sql(data_dir, sql)
    assert set(ignored_columns) <= set(df.columns)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert Counter(_to_tuples(actual)) == Counter(_to_tuples(expected))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_explain_output(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def unreadable(*folders):
    """Temporarily corrupt the folders' Parquet files to verify that the enclosed block never reads them."""
    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"made up for the test: not Parquet")
    yield
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)


def list_partition_dirs(table, but=()):
    partition_dirs = Path(table.location.removeprefix("file:")).glob("part=*")
    return [
        path
        for path in partition_dirs
        if int(path.name.removeprefix("part=")) not in but
    ]


def simulate_cluster(spark, partitions=8):
    """Disable automatic broadcast joins and partition coalescing so small inputs span multiple tasks."""
    return using_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions),
        },
    )


class CallCountingModels:
    """Wrap the stub models and count the calls to each with an accumulator."""

    def __init__(self, spark):
        self._counters = {}
        self.models = Models(
            parser=self._counted(spark, "parser", stand_ins.text_parser),
            audio_extractor=self._counted(
                spark, "extractor", stand_ins.unchanged_audio
            ),
            speech=self._counted(spark, "speech", stand_ins.text_speech),
        )

    @property
    def calls(self):
        return {
            role: counter.value
            for role, counter in self._counters.items()
            if counter.value
        }

    def _counted(self, spark, role, load_model):
        counter = self._counters[role] = spark.sparkContext.accumulator(0)
        model = load_model()

        def call_model(content, file_type):
            counter.add(1)
            return model(content, file_type)

        return lambda: call_model


def unloadable():
    raise OSError("no weights")


BROKEN_MODELS = Models(parser=unloadable, audio_extractor=unloadable, speech=unloadable)


class ParquetStreamSource:
    """A streaming source for tests that reads one Parquet file per micro-batch from a folder."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = Path(folder)
        self.schema = schema
        self.folder.mkdir()
        self._sent = 0

    def send(self, *rows):
        self._sent += 1
        temp_path = self.folder / f".{uuid4().hex}"
        pq.write_table(create_arrow_table(self.schema, rows), temp_path)
        os.utime(temp_path, (NOW.timestamp() + self._sent,) * 2)
        temp_path.rename(self.folder / f"{self._sent}.parquet")

    def stream(self):
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))
