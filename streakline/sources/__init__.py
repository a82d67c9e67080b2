"""Readers and writers: the three ledger sources, date spines and the
date-partitioned tables the pipeline maintains."""
