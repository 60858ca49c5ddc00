"""From raw documents to a training mixture in five stages.

Each stage consumes the previous stage's output. Outputs are written to shared storage and read back, so losing an
executor recomputes at most one stage. Run or resume with ``python corpus_pipeline.py --data DIR --out DIR``.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from bayflow.llm.decontamination import drop_contaminated
from bayflow.llm.exact_dedup import drop_exact_duplicates
from bayflow.llm.language import filter_by_language, train_language_model
from bayflow.llm.queries import read, build_target_mixture
from bayflow.llm.simhash import drop_near_duplicates
from bayflow.session import build_session
from bayflow.sources.files import HadoopFileSystem
from bayflow.workspace import new_scratch_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in languages learned from the corpus's own labels.

    Null texts and texts without letters are dropped. Unlabeled documents are scored as usual; duplicate rows are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per connected component of SimHash matches. Blank texts form one component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing 80% of a benchmark item's shingles. Keep null or empty texts and duplicate rows."""
    return drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the target mixture, with one row per document and epoch.

    Null labels form their own branch of the mixture, and blank texts are dropped.
    """
    return build_target_mixture(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents."""
    return resume(spark, sf_dir, new_scratch_path(spark, "corpus"))


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the stages that have no output yet in ``folder``, which must be new or from a run on the same data.

    Each stage commits by renaming a staging directory, so partial output from a crash is never treated as complete.
    """
    docs = read(spark, sf_dir, "documents")
    fs = HadoopFileSystem(spark)
    for name, stage in STAGES:
        if not fs.exists(f"{folder}/{name}"):
            staging_path = f"{folder}/draft-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for each stage's result; finished stages aren't repeated",
    )
    args = parser.parse_args()
    spark = build_session("bayflow corpus")
    resume(spark, args.data, args.out)
    for name, _ in STAGES:
        print(
            f"{args.out}/{name}: {spark.read.parquet(f'{args.out}/{name}').count()} rows"
        )


if __name__ == "__main__":
    main()
