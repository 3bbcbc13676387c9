"""Apply one corpus operator to an input, and write its result to a new folder."""

from __future__ import annotations

import json
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakemart.llm import recipe, warc
from lakemart.llm.archive import Archive
from lakemart.llm.corpus import read_corpus
from lakemart.llm.embeddings import cluster_by_embedding
from lakemart.llm.fingerprints import (
    compute_entropy_precedence,
    fingerprint,
    read_precedence,
    write_precedence,
)
from lakemart.llm.lines import drop_repeated_lines
from lakemart.llm.mixing import Target, Tempered, mix, word_count
from lakemart.llm.packing import pack, assemble_sequences
from lakemart.llm.sharding import assign_shards, write_shards
from lakemart.llm.simhash import drop_near_duplicates
from lakemart.llm.substrings import drop_repeated_passages
from lakemart.llm.tokens import tokenize_and_split
from lakemart.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from lakemart.session import build_session


class Commands:
    """One method per command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark, self.options = spark, options

    def fit_toxicity(self) -> None:
        """Train a toxicity model on labelled documents, and store it."""
        labels = self.spark.read.parquet(self.options.labels)
        model = fit_toxicity(
            self._input(), labels, max_examples=self.options.max_examples
        )
        model.write(self.spark, self.options.output)

    def drop_toxic(self) -> None:
        """Keep the documents that a stored model finds harmless."""
        model = ToxicityModel.read(self.spark, self.options.model)
        self._write(drop_toxic(self._input(), model, self.options.threshold))

    def drop_lines(self) -> None:
        """Cut the lines that many documents share."""
        limits = self.options.min_chars, self.options.min_documents
        self._write(drop_repeated_lines(self._input(), *limits, self.options.keep))

    def drop_passages(self) -> None:
        """Cut the runs of words that occur earlier in the corpus."""
        self._write(drop_repeated_passages(self._input(), self.options.words))

    def drop_copies(self) -> None:
        """Keep one document of each group of near copies."""
        limits = self.options.shingle_words, self.options.max_distance
        self._write(drop_near_duplicates(self._input(), *limits))

    def group_vectors(self) -> None:
        """Group embeddings by cosine, and mark the one to keep of each group."""
        self._write(cluster_by_embedding(self._input(), self.options.threshold))

    def fingerprint(self) -> None:
        """Write each document's similarity digest, and the ranking of windows that they rest on."""
        docs, output = self._input(), self.options.output
        if self.options.like:
            precedence = read_precedence(self.spark, f"{self.options.like}/precedence")
        else:
            precedence = compute_entropy_precedence(docs)
        write_precedence(self.spark, precedence, f"{output}/precedence")
        digests = docs.select(
            "doc_id", fingerprint("text", precedence).alias("fingerprint")
        )
        digests.write.parquet(f"{output}/digests")

    def mix(self) -> None:
        """Draw a sample whose words are shared out over sources, languages or topics as asked."""
        docs = self._input().withColumn("n_tokens", word_count("text"))
        share = self.options.share
        seed = self.options.seed
        strict = self.options.strict
        mixed = mix(docs, self.options.targets, share, seed=seed, strict=strict)
        self._write(mixed.filter("selected").drop("selected"))

    def pack(self) -> None:
        """Tokenize documents, and pack them into training sequences."""
        capacity = self.options.tokens
        pieces = tokenize_and_split(
            self._input(), self.options.tokenizer, capacity, self.options.end_id
        )
        self._write(assemble_sequences(pack(pieces, capacity)))

    def shard(self) -> None:
        """Deal rows into shards of equal size, one folder each."""
        assigned = assign_shards(
            self._input(), self.options.shards, slack=self.options.slack
        )
        write_shards(assigned, self.options.output)

    def archive(self) -> None:
        """Store the records of WARC files with each payload once."""
        records = warc.read_files(self.spark, self.options.input)
        Archive.of_records(records).write(self.options.output)

    def restore(self) -> None:
        """Write the records of an archive back to WARC files, byte for byte."""
        records = Archive.read(self.spark, self.options.input).records()
        warc.write_files(records, self.options.output)

    def _input(self) -> DataFrame:
        return read_corpus(self.spark, self.options.input)

    def _write(self, rows: DataFrame) -> None:
        rows.write.parquet(self.options.output)


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.run(Commands(build_session(), options))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m lakemart.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> Callable:
        name = run.__name__.replace("_", "-")
        text = run.__doc__
        added = commands.add_parser(
            name,
            help=text,
            description=text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        added.add_argument("input", help="file or folder to read")
        added.add_argument("output", help="folder to write, which must not exist yet")
        added.set_defaults(run=run)
        return added.add_argument

    option = command(Commands.fit_toxicity)
    option("--labels", required=True, help="Parquet table of doc_id and toxic")
    option(
        "--max-examples", type=int, default=200_000, help="most documents to learn from"
    )

    option = command(Commands.drop_toxic)
    option("--model", required=True, help="folder that fit-toxicity wrote")
    option(
        "--threshold", type=float, default=0.5, help="least score of a toxic document"
    )

    option = command(Commands.drop_lines)
    option("--min-chars", type=int, default=40, help="shorter lines always stay")
    option(
        "--min-documents",
        type=int,
        default=5,
        help="lines of fewer documents always stay",
    )
    option(
        "--keep",
        choices=("first", "last"),
        default="first",
        help="document that keeps a line",
    )

    option = command(Commands.drop_passages)
    option("--words", type=int, default=20, help="least length of a passage")

    option = command(Commands.drop_copies)
    option(
        "--shingle-words",
        type=int,
        default=recipe.SHINGLE_WORDS,
        help="words per shingle",
    )
    option(
        "--max-distance",
        type=int,
        default=recipe.MAX_BIT_DISTANCE,
        help="bits that may differ",
    )

    option = command(Commands.group_vectors)
    option("--threshold", type=float, default=0.9, help="least cosine of a link")

    option = command(Commands.fingerprint)
    option(
        "--like",
        help="an earlier output, with whose digests these are to be comparable",
    )

    option = command(Commands.mix)
    option("--targets", type=_targets, required=True, help=_targets.__doc__)
    option(
        "--share",
        type=float,
        default=recipe.TOKEN_FRACTION,
        help="share of all words to draw",
    )
    option("--seed", type=int, default=0, help="another seed draws another sample")
    option("--strict", action="store_true", help="fail if a target is out of reach")

    option = command(Commands.pack)
    option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    option("--end-id", type=int, required=True, help="id that ends each document")
    option(
        "--tokens", type=int, default=recipe.SEQUENCE_TOKENS, help="room in a sequence"
    )

    option = command(Commands.shard)
    option("--shards", type=int, required=True, help="number of shards")
    option(
        "--slack",
        type=float,
        default=0.0,
        help="spare room, so fewer rows move to a new shard",
    )

    command(Commands.archive)
    command(Commands.restore)
    return parser


def _targets(text: str) -> dict[str, Target]:
    """JSON with weights or an exponent per column: {"lang": {"en": 3, "de": 1}, "source": 0.5}"""
    return {
        column: target if isinstance(target, dict) else Tempered(float(target))
        for column, target in dict(json.loads(text)).items()
    }
