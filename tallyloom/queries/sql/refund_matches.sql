SELECT * FROM $refunds
