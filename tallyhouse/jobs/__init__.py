"""Job-market analytics on scraped postings for analyst roles."""
