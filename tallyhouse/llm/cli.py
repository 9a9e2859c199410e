"""Apply a corpus operator to a Parquet table and write the result to a new directory.

Filters preserve the input schema, so they can be chained.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.frames import fold_case_and_space, unchanged
from tallyhouse.llm.html_text import extract_page_texts
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.line_dedup import remove_boilerplate
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.quality import drop_low_quality, train_quality_model
from tallyhouse.llm.queries import MIN_QUALITY_SCORE
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.token_counts import TokenCountCache, count_tokens
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.llm.warc import write_archive
from tallyhouse.session import session_builder


def quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a quality classifier on the labelled documents and drop low-scoring documents."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(args.labels))
    drop_low_quality(docs, model, min_score=args.min_score).write.parquet(args.output)


def exact_dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Deduplicate documents by exact text, keeping the smallest id."""
    normalizer = fold_case_and_space if args.fold else unchanged
    drop_exact_duplicates(docs, normalise=normalizer).write.parquet(args.output)


def near_dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove near-duplicates, keeping the smallest id in each cluster."""
    dedup_df = drop_near_duplicates(
        docs, words_per_shingle=args.shingle, threshold=args.threshold
    )
    dedup_df.write.parquet(args.output)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = docs.sparkSession.read.parquet(args.benchmark)
    drop_contaminated(docs, benchmark_df).write.parquet(args.output)


def substring_dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove passages that already appear in an earlier document."""
    remove_repeated_passages(docs, window=args.window).write.parquet(args.output)


def languages(docs: DataFrame, args: argparse.Namespace) -> None:
    """Label language spans in all documents, using a model trained on those with a known lang."""
    identify_languages(docs, train_language_model(docs)).write.parquet(args.output)


def token_counts(docs: DataFrame, args: argparse.Namespace) -> None:
    """Count tokens per document, tokenizing only texts that are not already cached."""
    cache = TokenCountCache(
        docs.sparkSession, args.cache, Vocabulary.load(args.tokenizer)
    )
    count_tokens(docs, cache).write.parquet(args.output)


def pack(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenize and pack documents into training sequences padded with the EOS token."""
    vocabulary = Vocabulary.load(args.tokenizer)
    capacity = args.capacity
    chunks = pack_documents(docs, vocabulary, end_id=args.end_id, capacity=capacity)
    assemble_sequences(chunks, pad_id=args.end_id, capacity=capacity).write.parquet(
        args.output
    )


def line_dedup(pages: DataFrame, args: argparse.Namespace) -> None:
    """Extract each web page's visible text and remove boilerplate lines repeated on its site."""
    remove_boilerplate(
        extract_page_texts(pages), max_share=args.max_share
    ).write.parquet(args.output)


def archive(pages: DataFrame, args: argparse.Namespace) -> None:
    """Write web pages to an indexed WARC archive."""
    write_archive(pages, args.output)


_ARGUMENTS = {
    "source": {
        "help": "a table of documents (doc_id, text) or web pages (page_id, url, html)"
    },
    "output": {"help": "the folder to create for the result"},
    "--labels": {
        "required": True,
        "help": "a table of doc_id and quality, which is 0 or 1",
    },
    "--min-score": {
        "type": float,
        "default": MIN_QUALITY_SCORE,
        "help": "the least score that stays",
    },
    "--fold": {
        "action": "store_true",
        "help": "ignore case and the amount of white space",
    },
    "--shingle": {"type": int, "default": 5, "help": "words per shingle"},
    "--threshold": {
        "type": float,
        "default": 0.8,
        "help": "the least similarity of near copies",
    },
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--window": {
        "type": int,
        "default": 50,
        "help": "the words of the shortest passage to remove",
    },
    "--tokenizer": {
        "required": True,
        "help": "a .json or .model file, or one in $TOKENIZER_DIR",
    },
    "--cache": {"required": True, "help": "the folder that keeps counts between runs"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the token that ends each document",
    },
    "--capacity": {"type": int, "default": 2048, "help": "tokens per sequence"},
    "--max-share": {
        "type": float,
        "default": 0.1,
        "help": "a line on more of a site's pages goes",
    },
}
_COMMANDS: dict[Callable[[DataFrame, argparse.Namespace], None], str] = {
    quality: "--labels --min-score",
    exact_dedup: "--fold",
    near_dedup: "--shingle --threshold",
    decontaminate: "--benchmark",
    substring_dedup: "--window",
    languages: "",
    token_counts: "--tokenizer --cache",
    pack: "--tokenizer --end-id --capacity",
    line_dedup: "--max-share",
    archive: "",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser("tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in "source", "output", *options.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    args.action(session_builder().getOrCreate().read.parquet(args.source), args)
