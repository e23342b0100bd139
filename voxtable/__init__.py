"""voxtable: speech-corpus annotation, tagging and description jobs on Spark.

The package turns the three stages of preparing a text-to-speech corpus into
DataFrame jobs:

1. annotate: clips and transcripts become per-utterance measures
   (pitch, SNR, C50, speaking rate, phonemes, quality scores);
2. tag: measures become keywords through bins that are stored in a spec table
   or fitted on the corpus;
3. describe: keywords fill a prompt template and a generator writes one
   natural-language description per utterance, resumably.

Around them sit the ingest, cleaning, merging, reporting and export jobs a
corpus team needs. Every operator is a ``DataFrame -> DataFrame`` function, so
they compose with ``df.transform``.
"""

__version__ = "0.1.0"
