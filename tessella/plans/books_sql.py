"""DuckDB SQL for the book tables whose content SQL can state directly."""

BOOK_TEXTS_SQL = """
SELECT book_id, count(*) AS n_lines, string_agg(value, ' ' ORDER BY line_no) AS text
FROM book_lines GROUP BY book_id
"""
