"""Column expressions for text, JSON documents, timestamps, leads, hotels and chat turns."""
