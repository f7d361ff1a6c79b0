"""Data sources: the live service, recorded responses, page files and the landing folder."""
