"""License notices in texts, by fixed phrases and by similarity to notice templates.

The similarity join is exact. Template words are ordered by how often the whole
corpus uses them, rarest first. A block of text that holds enough of a
template's words must hold one of its first few (the prefix), so only the
surroundings of these rare words are looked at. Of these, blocks with too few
words from some position of the order on are discarded before the comparison.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, map_batches
from chartlake.llm.words import ASCII_LOWER, LETTERS_DIGITS, hash_word, run_hashes, runs, text_slices

#: Word sequences that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The wording by which authors put a work under a license, as the licenses' own texts recommend it. Each comes with a
#: pattern of the words that tell this license from others with nearly the same notice: its name, version or conditions.
TEMPLATES = [
    ("apache-2", "licensed under the apache license version 2 0", r"\bapache (software )?(license )?(version )?2\b"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", r"\bapache org licenses license 2\b"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ""),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", r"\battribution\b(?! (non ?commercial|share ?alike|no ?deriv))"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", r"\bnon ?commercial\b"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", r"\bgnu general public license (((?!version )\w+ )*version )?3\b"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", r"\bgnu general public license\b"),
    ("mit", "released under the mit license", r"\bmit\b"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", r"\bassociated documentation\b"),
]
CONTAINMENT = 0.8


#: Candidate blocks that are compared at once, which bounds the memory for texts full of notices.
BLOCKS_AT_ONCE = 1 << 14


@dataclass
class Template:
    """A notice's distinct words, rarest first, and the longest block to hold them.

    ``order`` gives each vocabulary word's position among them, or -1; its last
    entry stands for all other words. ``own_words`` must stand in a block before
    it gives the label.
    """

    label: str
    own_words: re.Pattern
    order: np.ndarray
    n_words: int
    needed: int
    span: int

    @property
    def prefix(self) -> int:
        """A block with enough of the words holds one of this many first ones."""
        return self.n_words - self.needed + 1


def _vocabulary(templates: list[tuple[str, str, str]]) -> np.ndarray:
    return np.array(sorted({hash_word(word) for _, text, _ in templates for word in text.split()}), np.uint64)


def _numbers(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each word's number in the vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def word_counts(docs: DataFrame, templates: list[tuple[str, str, str]], text_column: str = "text") -> np.ndarray:
    """How often all texts together use each template word, in vocabulary order."""
    vocabulary = _vocabulary(templates)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = np.zeros(len(vocabulary), np.int64)
        for _, _, data, offsets in text_slices(batch.column(0)):
            data = ASCII_LOWER[data]
            numbers = _numbers(vocabulary, run_hashes(data, runs(data, offsets, LETTERS_DIGITS), LETTERS_DIGITS))
            total += np.bincount(numbers[numbers >= 0], minlength=len(vocabulary))
        return pa.record_batch([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    counted = map_batches(docs.select(text_column), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = np.zeros(len(vocabulary), np.int64)
    for word, n in counted.collect():
        total[word] = n
    return total


def ordered_templates(templates: list[tuple[str, str, str]], counts: np.ndarray, containment: float) -> list[Template]:
    vocabulary = _vocabulary(templates)
    found = []
    for label, text, own_words in templates:
        hashes = np.array([hash_word(word) for word in text.split()], np.uint64)
        words = sorted(set(_numbers(vocabulary, hashes).tolist()), key=lambda word: (counts[word], word))
        order = np.full(len(vocabulary) + 1, -1, np.int16)
        order[words] = np.arange(len(words))
        found.append(Template(label, re.compile(own_words), order, len(words), math.ceil(containment * len(words) - 1e-9), math.ceil(len(hashes) / containment)))
    return found


def matching_blocks(numbers: np.ndarray, text: np.ndarray, template: Template) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every block that holds enough of the template's words: its first word, length and share of them.

    A block begins with one of the template's words. From each such word on, it
    is the shortest one with as many different ones as the span holds.
    """
    order = template.order[numbers]
    rare = np.flatnonzero((order >= 0) & (order < template.prefix))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    starts = np.flatnonzero(order >= 0) if len(rare) else rare
    following = np.r_[rare, len(order) + template.span][np.searchsorted(rare, starts)]
    starts = starts[following - starts < template.span]
    for k in range(0, len(starts), BLOCKS_AT_ONCE):
        first = starts[k : k + BLOCKS_AT_ONCE]
        at = np.minimum(first[:, None] + np.arange(template.span), len(order) - 1)
        near = np.where(text[at] == text[first][:, None], order[at], -1)
        # Without the first words in the order, the others must still make up the number needed.
        for position in range(template.prefix):
            enough = (near >= position).sum(axis=1) >= template.needed - position
            first, near = first[enough], near[enough]
        held, length = np.zeros(len(first), np.int64), np.ones(len(first), np.int64)
        for position in range(template.n_words):
            same = near == position
            held += same.any(axis=1)
            length = np.maximum(length, same.argmax(axis=1) + 1)
        enough = held >= template.needed
        found.append((first[enough], length[enough], held[enough] / template.n_words))
    first, length, share = (np.concatenate(part) for part in zip(*found))
    return first, length, share


def _per_text(text: np.ndarray, n_texts: int, columns: dict[str, pa.Array]) -> pa.ListArray:
    """Each text's entries as a list of structs, in their order."""
    order = np.argsort(text, kind="stable")
    ends = np.r_[0, np.cumsum(np.bincount(text, minlength=n_texts))].astype(np.int32)
    entries = pa.StructArray.from_arrays([column.take(pa.array(order)) for column in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(ends), entries)


def license_blocks(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str, str]] = TEMPLATES, containment: float = CONTAINMENT,
) -> DataFrame:
    """Find all places of every text that hold a phrase or resemble a template.

    Returns ``doc_id, n_words, phrases, blocks`` for every row. ``phrases`` lists
    the ``label`` and ``first_word`` of each phrase that stands in the text.
    ``blocks`` lists the blocks that hold at least ``containment`` of a template's
    distinct words: the ``template`` (its place in ``templates``) and its
    ``label``, the ``first_word``, the ``length`` in words, the ``share`` of the
    template's words, and whether the license is ``named``: notices of different
    licenses may differ in one word, so the template's pattern must match the
    block's words (in lower case, with single spaces) too. A block is a stretch of up to the template's length
    divided by ``containment``; there is one for each word that can begin it.

    Null and empty texts have no words and empty lists. Each row is judged
    alone, so repeated rows give repeated results.
    """
    ordered = ordered_templates(templates, word_counts(docs, templates, text_column), containment)
    vocabulary = _vocabulary(templates)
    sequences = [(label, [np.uint64(hash_word(word)) for word in phrase.split()]) for phrase, label in phrases.items()]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for begin, end, data, offsets in text_slices(batch.column(1)):
            data = ASCII_LOWER[data]
            words = runs(data, offsets, LETTERS_DIGITS)
            hashes, n_texts = run_hashes(data, words, LETTERS_DIGITS), len(offsets) - 1
            start = np.searchsorted(words.text, np.arange(n_texts + 1))
            places, names = [np.zeros(0, np.int64)], []
            for label, sequence in sequences:
                n = len(hashes) - len(sequence) + 1
                if n <= 0:
                    continue
                same = words.text[:n] == words.text[len(sequence) - 1 :]
                for k, word in enumerate(sequence):
                    same &= hashes[k : k + n] == word
                places.append(np.flatnonzero(same))
                names += [label] * len(places[-1])
            at = np.concatenate(places)
            phrased = _per_text(words.text[at], n_texts, {"label": pa.array(names, pa.string()), "first_word": pa.array(at - start[words.text[at]])})
            numbers = _numbers(vocabulary, hashes)
            found = [matching_blocks(numbers, words.text, template) for template in ordered]
            which = np.repeat(np.arange(len(found)), [len(first) for first, _, _ in found])
            at, length, share = (np.concatenate([np.zeros(0, kind), *part]) for kind, part in zip((int, int, float), zip(*found)))
            spoken = [
                " ".join(data[words.start[k] : words.end[k]].tobytes().decode() for k in range(first, first + n)) for first, n in zip(at.tolist(), length.tolist())
            ]
            named = [ordered[k].own_words.search(block) is not None for k, block in zip(which, spoken)]
            blocks = _per_text(words.text[at], n_texts, {
                "template": pa.array(which.astype(np.int32)), "label": pa.array([ordered[k].label for k in which], pa.string()),
                "first_word": pa.array(at - start[words.text[at]]), "length": pa.array(length), "share": pa.array(share), "named": pa.array(named, pa.bool_()),
            })
            yield pa.record_batch([batch.column(0)[begin:end], pa.array(np.diff(start)), phrased, blocks], ["doc_id", "n_words", "phrases", "blocks"])

    phrase = "label: string, first_word: long"
    block = "template: int, label: string, first_word: long, length: long, share: double, named: boolean"
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, phrases array<struct<{phrase}>>, blocks array<struct<{block}>>"
    return map_batches(rows, scan, schema)


def license_scan(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str, str]] = TEMPLATES, containment: float = CONTAINMENT,
) -> DataFrame:
    """Sum up the license notices of every whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: the number of words, the number of places where a phrase
    stands with the first and last of them, the labels by phrases alone and by
    phrases or by blocks that name their license, and the best share of a
    template's words among the text's matching blocks (1 where a phrase stands,
    0 without either). See ``license_blocks`` for the blocks and for odd rows.
    """
    found = license_blocks(docs, id_column, text_column, phrases, templates, containment)
    joined = lambda names: F.array_join(F.array_sort(names), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.array_distinct("phrases.label")).alias("base_labels"),
        joined(F.array_union("phrases.label", F.filter("blocks", lambda block: block["named"])["label"])).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"),
    )


def license_scan_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_scan(documents(spark, tables_dir))
