"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface, and the job that applies it
to a data folder. Nothing else in the library imports this subpackage.

chat_examples    prefix-target examples from conversations
mixing           entropy-balanced source mixture
simhash          SimHash near-duplicate groups found through Golay-code keys
quality_model    positive-unlabelled quality classifier
quality_rules    thresholds adapted per language and source
secrets          credential patterns and high-entropy spans
decontaminate    benchmark passages found through spaced seeds
repeats          long exact passages repeated across documents
sharding         extendible-hash shards under a byte limit
filter_audit     what quality filters remove in every order of applying them
vector_copies    near-duplicate embeddings found through learned binary codes
vector_codes     vectors compressed to codebook entries
main_text        article text of web pages by a conditional random field
"""
