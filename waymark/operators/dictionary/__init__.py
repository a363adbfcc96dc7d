"""Dictionaries, word statistics and a lexicon mined from the register's labels."""
