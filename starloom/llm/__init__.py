"""Jobs that prepare text corpora for training language models: quality and
toxicity scores, language identification, duplicate removal, vector search,
page extraction, tokenisation and packing.

Every operator takes DataFrames and returns DataFrames. It reads only the
columns that it names, so tables may carry others.
"""
