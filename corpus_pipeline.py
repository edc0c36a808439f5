"""Convert raw documents to training token ids in five stages, persisting the output of each stage.

Filters run first to reduce the input to later stages. Quality filtering runs before near-duplicate clustering, so
the document retained from each cluster is a high-quality one.
"""

import argparse
import hashlib
import itertools
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tradeloom.llm.bpe import encode_texts
from tradeloom.llm.cotraining import cotrain, drop_low_quality_documents
from tradeloom.llm.decontamination import drop_contaminated
from tradeloom.llm.minhash import drop_near_duplicates
from tradeloom.llm.personal_data import mask_personal_data
from tradeloom.llm.queries import read_table, load_word_vocabulary
from tradeloom.session import build_session
from tradeloom.sources.filesystem import Folder
from tradeloom.workspace import generate_unique_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier co-trained on ``labels``, including those with null text or no words."""
    return drop_low_quality_documents(
        docs, cotrain(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for any id whose text contains a ``benchmark`` item. Rows with a null text or id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in every row and recompute ``n_chars``. Null text stays null, with a null ``n_chars``."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and ``n_tokens``. Null text produces no tokens."""
    return encode_texts(docs, load_word_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` via :func:`run_stages` and return the final stage's output.

    Extra columns pass through every stage, and empty input produces an empty result.
    """
    *_, final_path = run_stages(spark, sf_dir, output).values()
    return spark.read.parquet(final_path)


def run_stages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> dict[str, str]:
    """Write each stage's output to Parquet and read it back for the next. Return the output paths by stage name.

    ``output`` is a shared directory and defaults to a new one. A rerun with the same directory resumes after the
    last stage completed for the same input files, identified by name, size and timestamp. Nothing is overwritten:
    an interrupted stage is rerun into a new attempt directory next to its partial output.
    """
    run_dir = (
        f"{output.rstrip('/')}/{_input_digest(spark, sf_dir)}"
        if output
        else generate_unique_path(spark, "corpus")
    )
    run_folder = Folder(spark, run_dir)
    docs = read_table(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        attempts = (f"{name}-{number}" for number in itertools.count(1))
        attempt = next(
            subdir
            for subdir in attempts
            if run_folder.exists(f"{subdir}/_SUCCESS") or not run_folder.exists(subdir)
        )
        paths[name] = f"{run_dir}/{attempt}"
        if not run_folder.exists(f"{attempt}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(paths[name])
        docs = spark.read.parquet(paths[name])
    return paths


def _input_digest(spark: SparkSession, sf_dir: str) -> str:
    files = [
        sorted(Folder(spark, f"{sf_dir}/{table}.parquet").files())
        for table in INPUT_TABLES
    ]
    return hashlib.sha256(json.dumps(files).encode()).hexdigest()[:16]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mask and encode a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help=f"folder with the Parquet tables {', '.join(INPUT_TABLES)}",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="shared folder for the results; give it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, path in run_stages(spark, args.data, args.output).items():
        print(f"{name}: {spark.read.parquet(path).count()} documents in {path}")


if __name__ == "__main__":
    main()
