"""Extract the main content of web pages by comparing pages from the same site (Yi, Liu and Li, 2003).

``dom`` parses a single page, ``style_tree`` merges a host's pages and scores the resulting nodes, and
``extraction`` removes low-importance boilerplate from each page.
"""
