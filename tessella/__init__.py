"""tessella: text search, entity counting, graph analytics, text classification,
exact decision trees and streaming bar labelling, written as Spark DataFrame jobs.

Subpackages:
    sources    -- line files, delimited records, CSV read and write
    functions  -- column expressions: text cleaning, tokenizers, trend rule, hash sampling
    operators  -- reusable DataFrame -> DataFrame operators (TF-IDF, graph, tree, ML, sketches)
    plans      -- the workloads: operators bound to input tables and output folders
    streaming  -- Structured Streaming jobs over price-bar files
"""

__version__ = "0.1.0"
