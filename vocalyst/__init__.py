"""vocalyst: customer-feedback and sales analytics as Spark jobs.

The package turns survey exports, HTML support tickets, contract lines, stored
model replies and vector indexes into the tables a product team works from:
a classified feedback backlog, ticket problem statements, theme reports, an
ideal-customer-profile matrix and retrieval results for chat questions.

Layout:

- ``functions``: column expressions (text cleaning, redaction, parsing, scores).
- ``operators``: reusable DataFrame operators (ordinals, latest-per-key,
  similarity search, connected components, tree reduce, model inference).
- ``sources``: readers and writers (tables, survey lines, ticket trees,
  workbooks, CSV, report store, warehouse publication).
- ``plans``: the jobs themselves, each a DataFrame pipeline.
- ``streaming``: incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
