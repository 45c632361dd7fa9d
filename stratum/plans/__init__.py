"""The warehouse models: bronze, silver, gold, history, marts, data tests and analyses."""
