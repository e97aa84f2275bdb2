"""Preparing text corpora for language-model training: near-duplicate and
repeated-span removal, quality and toxicity scoring, benchmark
decontamination, tokenisation, chat formatting, URL rules and page text.

Operators take and return DataFrames.  Spark partitions and shuffles all rows;
inside a task, text is handled as numpy arrays over Arrow batches.
"""
