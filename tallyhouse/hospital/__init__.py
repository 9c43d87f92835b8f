"""Hospital records: visits (encounters), procedures, patients, hospitals and payers."""
