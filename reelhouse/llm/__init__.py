"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operator on a table of documents, pages or vectors:

quality_rules   rules vote on each text; their accuracies are learned, not set
bpe             byte-pair encoding and decoding with a given vocabulary
warc            web archives: sorted, rolled by size, committed by manifest
mixing          how many words each source gives to a training mix
licenses        license notices found in running text
classifier      a learned quality score
sharding        documents dealt to shards of near-equal size
repeats         byte passages that an earlier document already holds
vectors         near-duplicate embeddings
similar_sets    near-duplicate documents by word shingles
"""
