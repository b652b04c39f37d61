"""Jobs that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. `queries` holds the jobs
over a folder of tables; every other module is one operator with an interface
of its own.
"""
