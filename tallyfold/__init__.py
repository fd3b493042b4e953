"""tallyfold: word frequencies over text collections and bulk maintenance of
keyed tables, written as plain PySpark DataFrame functions.

Subpackages:

* ``functions`` – column expressions (tokenizing, case folding, op names).
* ``sources`` – readers and writers: text files, typed tables, JDBC.
* ``operators`` – DataFrame-to-DataFrame operators (counts, orderings,
  key lookups, inserts with generated ids, updates, deletes, change logs,
  sketches, similarity).
* ``plans`` – whole jobs that read, transform and write, with the
  safety rules around output folders.
* ``streaming`` – Structured Streaming versions of the counting and
  change-log jobs.
"""

__version__ = "0.1.0"
