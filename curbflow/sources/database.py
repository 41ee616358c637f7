"""Read and write SQL database tables over JDBC.

Executors write batches to a staging table, its row count is validated, and a single statement copies
the rows to the target table. This makes loads atomic and prevents duplicate inserts.

JDBC converts timestamps through the JVM's time zone, which shifts them on any machine that doesn't
run in UTC. Timestamps are therefore stored as ``TIMESTAMP`` but transferred as strings in both directions.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField, StructType

from curbflow.functions.values import finite_or_null
from curbflow.schemas import DOUBLE, FLOAT, TIMESTAMP_NTZ
from curbflow.sources.filesystem import Location
from curbflow.sources.scratch import materialize, create_temp_folder, temporary_folder
from curbflow.sources.tables import quoted

DATABASE_URL_SETTING = "spark.curbflow.jdbc.url"

MAX_BATCH_ROWS = 100_000
WRITE_ATTEMPTS = 3

CONNECTION_DEFAULTS = {"preferTimestampNTZ": "true"}


@dataclass(frozen=True)
class Database:
    """A JDBC database client that uses at most ``connections`` concurrent readers or writers."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if not 1 <= self.batch_rows <= MAX_BATCH_ROWS:
            raise ValueError(
                f"a batch holds 1 to {MAX_BATCH_ROWS} rows, not {self.batch_rows}"
            )

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Create or replace the table with the schema and rows of ``df``.

        If a write fails, the existing table is preserved. NaN and infinities, which SQL lacks, become null.
        """
        spark = df.sparkSession
        column_ddl = _build_column_ddl(spark, df.schema, self._dialect(spark))
        drop_statements = (
            [f"DROP TABLE {table}"] if self.has_table(spark, table) else []
        )
        self._load(df, table, *drop_statements, f"CREATE TABLE {table} ({column_ddl})")

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table in one transaction, matching columns by name."""
        self._load(df, table)

    def count_rows(self, spark: SparkSession, table: str) -> int:
        with self._connection(spark) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def table_names(self, spark: SparkSession, schema: str | None = None) -> list[str]:
        """List the lowercase table names in ``schema``, which defaults to the connection's current schema."""
        with self._connection(spark) as connection:
            target_schema = (schema or connection.getSchema() or "").lower()
            result = connection.getMetaData().getTables(
                connection.getCatalog(), None, "%", None
            )
            tables = []
            while result.next():
                if result.getString("TABLE_TYPE").endswith("TABLE"):
                    tables.append(
                        (
                            result.getString("TABLE_SCHEM") or "",
                            result.getString("TABLE_NAME"),
                        )
                    )
        return sorted(
            name.lower()
            for table_schema, name in tables
            if table_schema.lower() == target_schema
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        schema, _, name = table.replace('"', "").lower().rpartition(".")
        return name in self.table_names(spark, schema)

    def schema_of(self, spark: SparkSession, table: str) -> StructType:
        return self._query(spark, f"SELECT * FROM {table}").schema

    def read_table(
        self, spark: SparkSession, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read a whole table in parallel, range-partitioned on the numeric column ``split_on``.

        Higher cardinality gives more balanced partitions, so the default is the first fractional column, or
        else the first integer column. A table without numeric columns is read over a single connection.
        """
        quote = self._dialect(spark).quoteIdentifier
        schema = self.schema_of(spark, table)
        dtypes = (FractionalType, NumericType)
        numeric_columns = (
            column.name
            for dtype in dtypes
            for column in schema
            if isinstance(column.dataType, dtype)
        )
        split_on = split_on or next(numeric_columns, None)
        predicates = split_on and self._even_ranges(spark, table, quote(split_on))
        select_list = ", ".join(
            _timestamp_to_text_sql(column, quote(column.name)) for column in schema
        )
        df = self._query(spark, f"SELECT {select_list} FROM {table}", predicates)
        return df.select(
            *(F.col(quoted(column.name)).cast(column.dataType) for column in schema)
        )

    def _even_ranges(
        self, spark: SparkSession, table: str, column: str
    ) -> list[str] | None:
        """Build partition predicates from the column's approximate quantiles. Nulls go in the first partition."""
        if self.connections == 1:
            return None
        values_df = self._query(spark, f"SELECT {column} FROM {table}").toDF("value")
        percentiles = [i / self.connections for i in range(1, self.connections)]
        value = F.coalesce(F.col("value").cast(DOUBLE), F.lit(-1e308))
        bounds = sorted(
            set(
                values_df.agg(F.percentile_approx(value, percentiles)).first()[0] or [0]
            )
        )
        ranges = (
            f"{column} > {low:.17e} AND {column} <= {high:.17e}"
            for low, high in pairwise(bounds)
        )
        return [
            f"({column} IS NULL OR {column} <= {bounds[0]:.17e})",
            *ranges,
            f"{column} > {bounds[-1]:.17e}",
        ]

    def _load(self, df: DataFrame, table: str, *setup_statements: str) -> None:
        """Load ``df`` into ``table`` through a staging table.

        Rows are first materialized to Parquet so the connection limit doesn't cap compute parallelism.
        If an executor is lost just after a task commits, the retried task inserts duplicates. On a row
        count mismatch, the staging table is therefore dropped and the write is retried with a new one.
        """
        spark = df.sparkSession
        quoted_names = list(map(self._dialect(spark).quoteIdentifier, df.columns))
        insert_clause = f"INSERT INTO {table} ({', '.join(quoted_names)})"
        select_list = ", ".join(map(self._from_staging, df.schema, quoted_names))
        with temporary_folder(spark) as folder:
            encoded_df = materialize(
                df.select(*map(_encode_timestamp, df.schema)), folder
            )
            expected_count = encoded_df.count()
            for _ in range(WRITE_ATTEMPTS):
                with self._staging_table(spark, df.schema) as staging:
                    self._write(encoded_df, staging, "append")
                    if (
                        staged_count := self.count_rows(spark, staging)
                    ) == expected_count:
                        self._execute(
                            spark,
                            *setup_statements,
                            f"{insert_clause} SELECT {select_list} FROM {staging}",
                        )
                        return
        raise RuntimeError(
            f"the staging table for {table} has {staged_count} rows, not {expected_count}"
        )

    @contextmanager
    def _staging_table(self, spark: SparkSession, schema: StructType) -> Iterator[str]:
        name = f"curbflow_staging_{uuid4().hex}"
        column_ddl = _build_column_ddl(
            spark, schema, self._dialect(spark), time="VARCHAR(26)"
        )
        self._execute(spark, f"CREATE TABLE {name} ({column_ddl})")
        try:
            yield name
        finally:
            self._execute(spark, f"DROP TABLE {name}")

    def _from_staging(self, column: StructField, name: str) -> str:
        if column.dataType != TIMESTAMP_NTZ:
            return name
        # Derby's CAST goes through the JVM's calendar, but its TIMESTAMP() function doesn't.
        conversion = (
            "TIMESTAMP({})"
            if self.url.startswith("jdbc:derby:")
            else "CAST({} AS TIMESTAMP)"
        )
        return f"CASE WHEN {name} <> '' THEN {conversion.format(name)} END"

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a connection from Spark's JDBC connection factory, scoped to one transaction."""
        properties = spark._jvm.PythonUtils.toScalaMap(self._properties())
        options = _jdbc_package(spark).JDBCOptions(self.url, "unused", properties)
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_rows, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, mode, self._properties())

    def _query(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url,
            f"({query}) asked",
            predicates=predicates,
            properties=self._properties(),
        )

    def _properties(self) -> dict[str, str]:
        properties = {
            "user": self.user,
            "password": self.password,
            "fetchsize": str(self.batch_rows),
        }
        non_null_properties = {
            key: value for key, value in properties.items() if value is not None
        }
        return {**CONNECTION_DEFAULTS, **non_null_properties, **self.options}


def _jdbc_package(spark: SparkSession) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def _build_column_ddl(
    spark: SparkSession,
    schema: StructType,
    dialect: JavaObject,
    time: str | None = None,
) -> str:
    """Build DDL column definitions for ``dialect``. If given, ``time`` overrides the SQL type of timestamps."""
    sql_type = _jdbc_package(spark).JdbcUtils.getJdbcType
    types = {TIMESTAMP_NTZ: time} if time else {}
    for dtype in {column.dataType for column in schema} - types.keys():
        types[dtype] = sql_type(
            spark._jsparkSession.parseDataType(dtype.json()), dialect
        ).databaseTypeDefinition()
    return ", ".join(
        f"{dialect.quoteIdentifier(column.name)} {types[column.dataType]}"
        for column in schema
    )


def _encode_timestamp(column: StructField) -> Column:
    """Encode timestamps as strings for staging, and replace non-finite floats with null.

    Null timestamps become empty strings because Derby rejects Spark's null for a VARCHAR column.
    """
    value = F.col(quoted(column.name))
    if column.dataType in (FLOAT, DOUBLE):
        return finite_or_null(value, column.dataType).alias(column.name)
    return (
        F.coalesce(value.cast("string"), F.lit("")).alias(column.name)
        if column.dataType == TIMESTAMP_NTZ
        else value
    )


def _timestamp_to_text_sql(column: StructField, name: str) -> str:
    if column.dataType != TIMESTAMP_NTZ:
        return name
    date_sql = f"CAST(CAST({name} AS DATE) AS CHAR(10))"
    time_sql = f"CAST(CAST({name} AS TIME) AS CHAR(8))"
    fraction_sql = f"SUBSTR(CAST({name} AS VARCHAR(29)), 20)"
    return f"{date_sql} || ' ' || {time_sql} || {fraction_sql} AS {name}"


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database in the driver JVM. Only supported in local mode."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            "executors can't reach an embedded database; give the URL of a shared one"
        )
    folder = Location(spark, create_temp_folder(spark)).path.toUri().getPath()
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    # Additional writers would only block each other.
    return Database(f"jdbc:derby:{folder}/database;create=true", connections=2)


def get_default_database(spark: SparkSession) -> Database:
    """Return the database for dataset jobs: ``spark.curbflow.jdbc.url`` if set, otherwise a new embedded one."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return Database(url) if url else create_embedded_database(spark)
