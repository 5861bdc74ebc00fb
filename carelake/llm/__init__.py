"""Operations for preparing language-model training text: filters, deduplication, encoding and formatting."""
