"""Preparation of text corpora for language-model training: duplicate removal,
filtering, decontamination, scoring, tokenisation and packing."""
