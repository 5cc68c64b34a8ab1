"""Read and write profiles as wide-format part files, each containing only the columns it uses.

Single-machine tools stage and exchange profiles in this format. When source files are staged independently, a
borrower whose loans span files gets a partial row in each part; ``export_parts`` avoids this.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import array_of
from riskloom.operators.assembly import cell_columns, fill_zero, join_counts_and_shares
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.matrix import Matrix, encode
from riskloom.operators.quality import column_coverage
from riskloom.operators.sizing import join_wide
from riskloom.operators.vocabulary import COUNT, Vocabulary, learn_vocabulary
from riskloom.schema import (
    CREDIT,
    FEATURES,
    FILE_NAME,
    HISTORY_LENGTH,
    LABEL,
    LEGACY_HISTORY_LENGTH,
    HistorySpec,
)
from riskloom.session import checkpointed, map_concurrently, run_parallel_jobs
from riskloom.sources.delimited import is_csv, read_csv, write_csv
from riskloom.sources.inputs import read_histories, read_labels
from riskloom.sources.matrices import write_matrix
from riskloom.sources.outputs import current_version, new_version
from riskloom.sources.parquet import FileRange, read_with_merged_schema
from riskloom.sources.tables import write_table
from riskloom.sources.wide_files import write_wide_files

COUNT_FILES = FileRange("count_")
SHARE_FILES = FileRange("share_")


def stage_count_parts(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    spec: HistorySpec = CREDIT,
    files: FileRange | None = None,
) -> None:
    """Write one count part per source file, with the same name and a column for each category in that file."""
    history = read_histories(spark, history_path, spec, files, with_file_name=True)
    terms = learn_vocabulary(history, spec).terms
    per_file_vocabulary = Vocabulary(
        replace(spec, keys=(FILE_NAME, *spec.keys)),
        terms,
        tuple(t.column(COUNT) for t in terms),
    )
    counts = checkpointed(encode(history, per_file_vocabulary).rows)
    values = F.col(FEATURES).cast("array<bigint>")
    with new_version(spark, output_path, is_empty=counts.isEmpty()) as version_dir:
        write_wide_files(
            counts,
            spec.keys,
            values,
            values.cast("array<boolean>"),
            [t.column() for t in terms],
            version_dir,
        )


def stack_count_parts(
    spark: SparkSession,
    parts_path: str,
    output_path: str,
    spec: HistorySpec = CREDIT,
    files: FileRange | None = None,
) -> DataFrame:
    """Write the union of the count parts as a zero-filled table, and return column coverage before filling."""
    combined = _stack(spark, parts_path, files, spec)
    columns = [
        name
        for name in combined.columns
        if name not in (FILE_NAME, HISTORY_LENGTH, *spec.keys)
    ]
    write_table(fill_zero(combined, columns), output_path)
    return column_coverage(combined, columns)


def export_parts(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    spec: HistorySpec = CREDIT,
    files: FileRange | None = None,
) -> None:
    """Write ``count_<part>`` and ``share_<part>`` file pairs, replacing all parts of any previous export.

    Each history is written to a single part, named after the first source file (by name) containing its loans.
    """
    history = read_histories(spark, history_path, spec, files, with_file_name=True)
    vocabulary = learn_vocabulary(history, spec)
    part_assignments = history.groupBy(*spec.keys).agg(
        F.min(FILE_NAME).alias(FILE_NAME)
    )
    rows = checkpointed(encode(history, vocabulary, part_assignments).rows)
    columns = [term.column() for term in vocabulary.terms]
    counts, shares = (
        F.slice(FEATURES, 1 + block_index * len(columns), len(columns))
        for block_index in (0, 1)
    )
    counts, presence_mask = counts.cast("array<bigint>"), counts.cast("array<boolean>")
    with new_version(spark, output_path, is_empty=rows.isEmpty()) as version_dir:
        run_parallel_jobs(
            spark,
            lambda: write_wide_files(
                _prefix_file_names(rows, COUNT_FILES),
                spec.keys,
                counts,
                presence_mask,
                columns,
                version_dir,
            ),
            lambda: write_wide_files(
                _prefix_file_names(rows, SHARE_FILES),
                [*spec.keys, HISTORY_LENGTH],
                shares,
                presence_mask,
                columns,
                version_dir,
            ),
        )


def read_exported_parts(
    spark: SparkSession,
    parts_path: str,
    spec: HistorySpec = CREDIT,
    parts: FileRange = FileRange(""),
) -> DataFrame:
    """Read each history's ``part``, length, and ``counts`` and ``shares`` for that part's columns from a range of parts."""
    counts, shares = (
        _stack(
            spark, parts_path, replace(parts, prefix=kind.prefix + parts.prefix), spec
        )
        for kind in (COUNT_FILES, SHARE_FILES)
    )

    def pack_part_values(
        df: DataFrame, kind: FileRange, name: str, *extra_columns: str
    ) -> DataFrame:
        part = F.substr(F.col(FILE_NAME), F.lit(len(kind.prefix) + 1)).alias("part")
        non_null_values = F.array_compact(array_of(cell_columns(df, spec))).alias(name)
        return df.select(*spec.keys, part, non_null_values, *extra_columns)

    join_inputs = pack_part_values(counts, COUNT_FILES, "counts"), pack_part_values(
        shares, SHARE_FILES, "shares", HISTORY_LENGTH
    )
    joined = join_wide(
        *join_inputs, [*spec.keys, "part"], counts.count() * len(counts.columns)
    )
    column_types = {
        "counts": "array<bigint>",
        "shares": "array<double>",
        HISTORY_LENGTH: "int",
    }
    return joined.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def unstack_parts(
    counts: DataFrame, shares: DataFrame, output_path: str, spec: HistorySpec = CREDIT
) -> None:
    """Split the combined tables back into ``count_<file_name>`` and ``share_<file_name>`` files.

    Each file omits the feature columns that are entirely null within it.
    """
    spark = counts.sparkSession
    with new_version(
        spark, output_path, is_empty=counts.isEmpty() or shares.isEmpty()
    ) as version_dir:

        def write_parts(df_and_kind: tuple[DataFrame, FileRange]) -> None:
            df = _prefix_file_names(*df_and_kind)
            columns = cell_columns(df, spec)
            passthrough_columns = [
                name for name in (*spec.keys, HISTORY_LENGTH) if name in df.columns
            ]
            rows = checkpointed(
                df.select(
                    FILE_NAME, *passthrough_columns, array_of(columns).alias(FEATURES)
                )
            )
            write_wide_files(
                rows,
                passthrough_columns,
                F.col(FEATURES),
                F.transform(FEATURES, F.isnotnull),
                columns,
                version_dir,
            )

        map_concurrently(
            spark, write_parts, [(counts, COUNT_FILES), (shares, SHARE_FILES)]
        )


def assemble_parts(
    spark: SparkSession,
    parts_path: str,
    count_files: FileRange,
    share_files: FileRange,
    output_path: str,
    label_path: str | None = None,
    spec: HistorySpec = CREDIT,
    columns: Collection[str] | None = None,
    pair_split_ids: bool = False,
) -> Matrix:
    """Join a directory's count and share parts into a feature matrix, write it, and read it back.

    The output is CSV if its path ends in ``.csv``. ``columns`` selects the ``<feature>_<value>`` columns to keep.
    Counts, shares and any labels are inner-joined on id. Shares of partial histories cannot be combined, so an id
    in multiple parts raises an error unless ``pair_split_ids`` is set, which emits every pair of its count and share rows.
    """
    counts, shares = (
        _stack(spark, parts_path, files, spec) for files in (count_files, share_files)
    )
    for parts in () if pair_split_ids else (counts, shares):
        if (
            duplicate_key := parts.groupBy(*spec.keys)
            .count()
            .where(F.col("count") > 1)
            .first()
        ):
            raise ValueError(
                f"{duplicate_key} spans several parts; build the matrix from the raw histories instead"
            )
    matrix = join_counts_and_shares(counts, shares, spec, columns)
    if label_path is not None:
        # The rows are already sorted by the join keys, so a sort-merge join shuffles only the labels.
        labels = read_labels(spark, label_path, spec).hint("merge")
        matrix = matrix.with_rows(matrix.rows.join(labels, list(spec.keys)))
    wide = matrix.to_wide(
        spec.keys, [] if label_path is None else [LABEL], whole_counts=True
    )
    if not is_csv(output_path):
        return Matrix.aligned(
            write_matrix(wide, matrix.vocabulary, output_path), matrix.vocabulary
        )
    write_csv(wide, output_path)
    return Matrix.aligned(read_csv(spark, output_path, wide.schema), matrix.vocabulary)


def _prefix_file_names(rows: DataFrame, kind: FileRange) -> DataFrame:
    return rows.withColumn(FILE_NAME, F.concat(F.lit(kind.prefix), FILE_NAME))


def _stack(
    spark: SparkSession, parts_path: str, files: FileRange | None, spec: HistorySpec
) -> DataFrame:
    """Read the selected parts into one DataFrame. An empty dataset has no files to infer a schema from."""
    version = current_version(spark, parts_path)
    if version is not None and version.facts.get("is_empty"):
        keys_ddl = ", ".join(f"{key} bigint" for key in spec.keys)
        return create_small_dataframe(
            spark, [], f"{keys_ddl}, {HISTORY_LENGTH} int, {FILE_NAME} string"
        )
    return read_with_merged_schema(spark, parts_path, files).withColumnRenamed(
        LEGACY_HISTORY_LENGTH, HISTORY_LENGTH
    )
