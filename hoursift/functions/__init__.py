"""Column expressions for tokenisation, hour labels, edit distance and BM25."""
