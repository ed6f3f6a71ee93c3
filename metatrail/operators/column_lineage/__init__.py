"""Trace each output column back through mappings and renames to its source column.

The result has one row per output column and source column, with all names in upper case.
``stream_field`` is the field that the output step writes, and ``renames`` is the number of times it
was renamed. ``origin`` says how it entered the flow: as a selected ``column``, through an
``expression`` or a ``star``, from a ``file`` (whose path is then the ``source_table``) or from a
``lookup`` table. A ``row_count`` has a source table but no column. A field without a source is a
``constant``, was ``renamed_away`` before being written, or is ``ambiguous`` or ``unresolved``.
``in_catalog`` indicates whether the source exists in the catalog.
"""

from metatrail.operators.column_lineage.by_order import trace_columns

__all__ = ["trace_columns"]
