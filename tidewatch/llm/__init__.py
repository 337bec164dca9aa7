"""Training-data operators: sharding, filtering, extraction, tokenising, packing, scoring, de-duplication.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the stored tables with production settings.
Nothing outside this subpackage imports it.
"""
