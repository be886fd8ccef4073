"""Operators that prepare text, embeddings, web pages and chats as training data for language models.

Nothing else in the library imports this package. All of its operators follow these conventions:

* They read only the specified input columns. Other columns are passed through or ignored regardless of name,
  and an output column overwrites an input column of the same name.
* Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only triggers recomputation.
* The rows for a single key do not need to fit in a task's memory, but each individual text does.
"""
