"""Read and write relational databases over JDBC.

Rows are transferred in parallel through Spark's JDBC data source. The driver only issues SQL
statements to create tables, count rows and apply staged rows within a transaction.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.conform import (
    add_missing_columns,
    to_spark_schema,
    parse_varchar_length,
)
from duebook.session import is_single_process
from duebook.sources.scratch import materialize, create_work_folder

SETTING_PREFIX = "spark.duebook.database."
DEFAULT_BATCH_SIZE = 5000
DEFAULT_CONNECTIONS = 8

_LOAD_ATTEMPTS = 3
_MYSQL_FAMILY = ("mysql", "mariadb")
_MISSING_URL_MESSAGE = (
    f"set {SETTING_PREFIX}url to a database that all executors can reach"
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: Mapping[str, str]
    required: Collection[str] = ()
    constraints: Sequence[str] = ()
    indexes: Sequence[Sequence[str]] = ()
    written_by_spark: bool = True


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = DEFAULT_BATCH_SIZE
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_embedded: bool = False
    ) -> "Database":
        """Return the database configured by `spark.duebook.database.url`.

        Other settings under that prefix are `user`, `password`, `batchSize` and `connections`.
        If `or_embedded` is true and no URL is set, fall back to an `embedded` database.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, None)

        if not (get_setting("url") or or_embedded):
            raise RuntimeError(_MISSING_URL_MESSAGE)
        return cls(
            spark,
            get_setting("url") or cls.embedded(spark).url,
            {
                name: get_setting(name)
                for name in ("user", "password")
                if get_setting(name)
            },
            int(get_setting("batchSize") or DEFAULT_BATCH_SIZE),
            int(get_setting("connections") or DEFAULT_CONNECTIONS),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a temporary in-process Derby database. Remote executors cannot connect to it."""
        folder = create_work_folder(spark, "database")
        if not (is_single_process(spark) and folder.startswith("file:")):
            raise RuntimeError(_MISSING_URL_MESSAGE)
        folder = folder.removeprefix("file:")
        system_properties = spark._jvm.System.getProperties()
        system_properties.putIfAbsent("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:{folder}/data;create=true")

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., int]]:
        """Yield `execute(sql, *parameters)`. Commit on success and roll back on any error."""
        with closing(self._connect()) as connection:

            def execute(sql: str, *parameters: str) -> int:
                with closing(
                    _prepare_statement(connection, sql, parameters)
                ) as statement:
                    return statement.executeUpdate()

            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def number(self, sql: str, *parameters: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with closing(self._connect()) as connection:
            with closing(_prepare_statement(connection, sql, parameters)) as statement:
                result = statement.executeQuery()
                result.next()
                return result.getLong(1)

    def has_table(self, name: str) -> bool:
        return bool(self._ask_catalog("getTables", "TABLE_NAME", name, None))

    def index_names(self, table: str) -> set[str]:
        return self._ask_catalog("getIndexInfo", "INDEX_NAME", table, False, True)

    def create_if_absent(self, table: TableSpec) -> None:
        """Create the table and its indexes, skipping any that already exist."""
        exists = self.has_table(table.name)
        existing_names = (
            {table.name.lower(), *self.index_names(table.name)} if exists else set()
        )
        with self.transaction() as execute:
            for name, statement in create_statements(table, self.url).items():
                if name.lower() not in existing_names:
                    execute(statement)

    def append(self, df: DataFrame, table: TableSpec) -> None:
        """Insert `df` in batches, filling missing columns with null. Empty input is a no-op.

        Tasks commit independently, so a retried task can insert duplicates. See `replace_runs`.
        """
        options = {"batchsize": self.batch_size, "numPartitions": self.connections}
        writer = (
            add_missing_columns(df, table.columns)
            .select(*table.columns)
            .write.options(**options)
        )
        writer.jdbc(
            self.url, table.name, mode="append", properties=dict(self.properties)
        )

    def replace_runs(
        self, df: DataFrame, table: TableSpec, run_ids: Collection[str]
    ) -> int:
        """Replace the rows for `run_ids` with exactly one copy of `df` and return the row count.

        If an executor is lost after committing but before reporting success, Spark retries the task
        and inserts duplicates. A row count check detects this, and the load is retried from a
        materialized copy.
        """
        df = materialize(df)
        expected_count = df.count()
        count_sql = f"SELECT COUNT(*) FROM {table.name} WHERE {_build_run_id_predicate(run_ids)}"
        for _ in range(_LOAD_ATTEMPTS):
            self.delete_runs(table, run_ids)
            self.append(df, table)
            if self.number(count_sql, *run_ids) == expected_count:
                return expected_count
        self.delete_runs(table, run_ids)
        raise RuntimeError(
            f"{table.name} did not end up with the {expected_count} rows sent to it"
        )

    @contextmanager
    def holding(self, df: DataFrame, table: TableSpec, run_id: str) -> Iterator[int]:
        """Stage one run's rows in `table`, yield the row count and delete the rows on exit."""
        try:
            yield self.replace_runs(df, table, [run_id])
        finally:
            self.delete_runs(table, [run_id])

    def delete_runs(self, table: TableSpec, run_ids: Collection[str]) -> None:
        with self.transaction() as execute:
            execute(
                f"DELETE FROM {table.name} WHERE {_build_run_id_predicate(run_ids)}",
                *run_ids,
            )

    def read(
        self, table: TableSpec, column: str, boundaries: Sequence[int | str]
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on a non-null column at `boundaries`."""
        boundaries = sorted(set(boundaries))
        lower_bounds = [
            "1 = 1",
            *(f"{column} >= {boundary!r}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"{column} < {boundary!r}" for boundary in boundaries),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        options = {
            "fetchsize": str(self.batch_size),
            "customSchema": to_spark_schema(table.columns),
        }
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=predicates,
            properties={**self.properties, **options},
        )
        return df.select(*table.columns).toDF(*table.columns)

    def query(self, sql: str, columns: Mapping[str, str]) -> DataFrame:
        """Push a query down to the database over one connection. Intended for small results."""
        return self.read(TableSpec(f"({sql}) answer", columns), "", [])

    def read_by_number(self, table: TableSpec, column: str) -> DataFrame:
        """Read a table partitioned into equal-width ranges of a numeric column."""
        low, high = (
            self.number(f"SELECT {f}({column}) FROM {table.name}")
            for f in ("MIN", "MAX")
        )
        splits = range(1, self.connections)
        return self.read(
            table, column, [low + (high - low) * n // self.connections for n in splits]
        )

    def read_by_digest(self, table: TableSpec, column: str) -> DataFrame:
        """Read a table in equal-width ranges of a hex digest, which gives balanced partitions."""
        splits = range(1, self.connections)
        return self.read(
            table, column, [f"{0x10000 * n // self.connections:04x}" for n in splits]
        )

    def _ask_catalog(
        self, method_name: str, column: str, table: str, *args
    ) -> set[str]:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            table_identifier = (
                connection.getCatalog(),
                connection.getSchema(),
                stored_name,
            )
            with closing(
                getattr(metadata, method_name)(*table_identifier, *args)
            ) as result:
                return {
                    (result.getString(column) or "").lower()
                    for _ in iter(result.next, False)
                }

    def _connect(self):
        """Connect through Spark's JDBC connection factory so the same driver JARs are used."""
        jvm = self.spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_properties
        )
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )


def create_statements(table: TableSpec, url: str) -> dict[str, str]:
    """Build the DDL for a table and its indexes in the dialect of `url`, keyed by object name."""
    dialect = url.split(":")[1]
    is_mysql = dialect in _MYSQL_FAMILY

    def build_column_ddl(name: str, type_: str) -> str:
        if dialect == "derby" and (max_length := parse_varchar_length(type_)):
            # Derby counts UTF-16 code units and accepts Spark's null strings only in CLOB columns.
            needs_clob = table.written_by_spark and name not in table.required
            type_ = f"{'clob' if needs_clob else 'varchar'}({2 * max_length})"
        elif is_mysql and type_ == "timestamp":
            type_ = "datetime(6)"
        return f"{name} {type_}{' NOT NULL' if name in table.required else ''}"

    body = ", ".join(
        [
            *(build_column_ddl(*item) for item in table.columns.items()),
            *table.constraints,
        ]
    )
    options = " DEFAULT CHARSET=utf8mb4" if is_mysql else ""
    indexes = {
        f"{table.name}_{columns[0]}": ", ".join(columns) for columns in table.indexes
    }
    return {
        table.name: f"CREATE TABLE {table.name} ({body}){options}",
        **{
            name: f"CREATE INDEX {name} ON {table.name} ({cols})"
            for name, cols in indexes.items()
        },
    }


def upsert_statements(
    target: TableSpec,
    source: TableSpec,
    key: str,
    insert_only_columns: Collection[str],
    url: str,
) -> list[str]:
    """Build the SQL statements that upsert one run of `source` into `target`.

    Existing rows keep their values for `insert_only_columns`. Every bind parameter is the run ID.
    MySQL does not support MERGE, so it needs separate UPDATE and INSERT statements.
    """
    dialect = url.split(":")[1]

    def build_value_expr(name: str) -> str:
        # Cast explicitly because Derby's MERGE corrupts implicitly converted CLOB values.
        max_length = dialect == "derby" and parse_varchar_length(target.columns[name])
        return (
            f"CAST(s.{name} AS varchar({2 * max_length}))"
            if max_length
            else f"s.{name}"
        )

    names = ", ".join(target.columns)
    values = ", ".join(map(build_value_expr, target.columns))
    update_columns = [
        name
        for name in target.columns
        if name != key and name not in insert_only_columns
    ]
    join_condition = f"t.{key} = s.{key}"
    if dialect in _MYSQL_FAMILY:
        return [
            f"""UPDATE {target.name} t JOIN {source.name} s ON {join_condition}
            SET {", ".join(f"t.{name} = s.{name}" for name in update_columns)} WHERE s.run_id = ?""",
            f"""INSERT INTO {target.name} ({names})
            SELECT {values} FROM {source.name} s LEFT JOIN {target.name} t ON {join_condition}
            WHERE s.run_id = ? AND t.{key} IS NULL""",
        ]
    return [f"""MERGE INTO {target.name} t USING {source.name} s ON {join_condition}
        WHEN MATCHED AND s.run_id = ?
            THEN UPDATE SET {", ".join(f"{name} = {build_value_expr(name)}" for name in update_columns)}
        WHEN NOT MATCHED AND s.run_id = ? THEN INSERT ({names}) VALUES ({values})"""]


def _prepare_statement(connection, sql: str, parameters: Sequence[str]):
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(parameters, start=1):
        statement.setString(index, value)
    return statement


def _build_run_id_predicate(run_ids: Collection[str]) -> str:
    return f"run_id IN ({', '.join('?' * len(run_ids))})" if run_ids else "1 = 0"
