"""Preparing text corpora for language-model training: quality rules, sharding,
decontamination, pseudonyms, URL decisions, token files, classifiers, source
mixing and near-duplicate removal, each over a table of documents."""
