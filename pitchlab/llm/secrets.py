"""Find credentials in texts by their form and by how random their characters are."""

from __future__ import annotations

import argparse
import ast
import builtins
import datetime
import decimal
import errno
import logging
import math
import os
import signal
import socket
import tarfile
import threading
import unittest
import zipfile
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.expressions import let

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
STRING = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SAMPLE_ROWS = 20_000
SPAN = "array<struct<start:int,rank:int,end:int>>"


def matches(text: Column, pattern: str, rank: int, value: int = 0, least: int = 1) -> Column:
    """Spans of a pattern's matches whose group ``value`` has at least ``least`` characters.

    Positions follow from the lengths of the matches and of the text between them.
    """
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"),
        between.alias("gap"),
    )
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(F.length(match["whole"]), F.lit(0))
        one = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        spans = F.coalesce(state["spans"], F.array().cast(SPAN))
        kept = F.when(F.length(match["value"]) >= least, F.concat(spans, one)).otherwise(spans)
        return F.struct(end.alias("at"), kept.cast(SPAN).alias("spans"))

    spans = F.aggregate(found, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def codes(value: Column) -> Column:
    """Each character's place among ``CHARACTERS``."""
    return F.transform(F.split(value, ""), lambda char: F.instr(F.lit(CHARACTERS), char) - 1)


def common_identifiers() -> list[str]:
    """Names that programmers gave: those of Python's standard modules that every installation has."""
    modules = (argparse, ast, builtins, datetime, decimal, errno, logging, os, signal, socket, tarfile, threading, unittest, zipfile)
    names = {name for module in modules for name in dir(module)}
    names |= {method for module in modules for name in dir(module) if isinstance(getattr(module, name), type) for method in dir(getattr(module, name))}
    return sorted(name.strip("_") for name in names if name.isascii())


def transition_weights(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[float]:
    """For each pair of characters, how much likelier it is in random strings than in ordinary ones (log ratio).

    The Markov models are counted on about ``sample_rows`` documents. Strings that the
    patterns find are labelled random, other words of eight or more such characters
    ordinary. Few texts show how programs name things, so ordinary strings have a second
    model, of common identifiers, and a pair counts as ordinary if either model expects
    it. Credentials come in more alphabets than the samples show, so half of a random
    string's chances are spread evenly over all characters. Pairs seen once or twice in
    the documents are ignored: they may stem from a credential without a label.
    """
    size = len(CHARACTERS)
    share = min(1.0, sample_rows / max(1, docs.count()))
    body = F.col(text)
    drawn = docs.where(F.pmod(F.xxhash64(body, F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30)))
    secret = F.concat(*[F.regexp_extract_all(body, F.lit(p), F.lit(g)) for p, g in ((ASSIGN, 2), (ACCESS, 0), (HEX, 0))])
    rest = F.regexp_replace(body, f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    ordinary = F.regexp_extract_all(rest, F.lit(f"({STRING.replace('20', '8')})"), F.lit(1))
    strings = drawn.select(F.explode(F.array(F.struct(F.lit(1).alias("random"), secret.alias("s")), F.struct(F.lit(0).alias("random"), ordinary.alias("s")))).alias("x"))
    each = strings.select("x.random", F.explode("x.s").alias("string")).where(F.length("string") > 1).select("random", codes(F.col("string")).alias("c"))
    pairs = F.zip_with(F.slice("c", 1, F.size("c") - 1), F.slice("c", 2, F.size("c") - 1), lambda a, b: a * size + b)
    counts = [[0.0] * size**2 for _ in range(3)]
    for row in each.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect():
        if row["pair"] >= 0 and row["count"] > 2:
            counts[row["random"]][row["pair"]] += row["count"]
    for name in common_identifiers():
        # Names are also joined to others by signs, and written in capitals as constants.
        for form in (f"-{name}/", f"_{name.upper()}_"):
            places = [CHARACTERS.find(char) for char in form]
            for one, other in pairwise(places):
                if min(one, other) >= 0:
                    counts[2][one * size + other] += 1
    written, random, named = (chances(model, size) for model in counts)
    return [math.log((a + 1 / size) / 2 / max(b, c)) for a, b, c in zip(random, written, named, strict=True)]


def chances(counts: list[float], size: int, trust: float = 50.0) -> list[float]:
    """How likely each character follows each other one; rare pairs lean on how common the second is."""
    common = [sum(counts[at::size]) + 0.5 for at in range(size)]
    total = sum(common)
    sums = [sum(counts[at : at + size]) for at in range(0, size**2, size)]
    return [(count + trust * common[at % size] / total) / (sums[at // size] + trust) for at, count in enumerate(counts)]


def with_secrets(docs: DataFrame, weights: list[float], text: str = "text", least_odds: float = 4.0) -> DataFrame:
    """``docs`` with ``secrets``: ``kind, start, end`` of each find, by start (code points, end exclusive).

    Kinds: ``assign`` (a value of six or more characters given to a password, secret,
    token or key), ``access`` (cloud access keys), ``hex`` (24 or more hexadecimal
    characters) and ``random``: other strings of 20 or more characters that the
    model of random strings explains better than that of ordinary ones, by a log
    ratio of ``least_odds``. Finds of different patterns may overlap; ``random``
    ones are only added where no pattern matches. Null and empty texts have none.
    A column named ``secrets`` is replaced.
    """
    size = len(CHARACTERS)
    table = F.split(F.lit(",".join(f"{weight:.3f}" for weight in weights)), ",").cast("array<double>")

    def odds(span: Column) -> Column:
        string = F.substr(F.col("_body"), span["start"] + 1, span["end"] - span["start"])
        return let(codes(string), lambda c: F.aggregate(
            F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0), lambda total, at: total + F.get(table, F.get(c, at - 1) * size + F.get(c, at))
        ))

    body = F.col("_body")
    known = docs.withColumn("_body", F.coalesce(F.col(text), F.lit(""))).withColumn(
        "_known", F.concat(matches(body, ASSIGN, 0, value=2, least=6), matches(body, ACCESS, 1), matches(body, HEX, 2))
    ).withColumn("_strings", matches(body, STRING, 3))
    apart = F.filter("_strings", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    more = F.filter(apart, lambda span: odds(span) >= least_odds)
    names = F.array(*[F.lit(kind) for kind in KINDS])
    spans = F.transform(
        F.sort_array(F.concat("_known", more)),
        lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return known.withColumn("secrets", spans).drop("_body", "_known", "_strings")


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_secrets_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds credentials."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, transition_weights(docs))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = {f"n_{kind}": F.size(F.filter("secrets", of_kind(kind))).cast("long") for kind in KINDS[:3]}
    return found.select("doc_id", *[count.alias(name) for name, count in counts.items()], F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
