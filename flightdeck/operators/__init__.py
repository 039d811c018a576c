"""Reusable table operators: joins, grouped statistics, ranking, versions, sketches, graphs."""
