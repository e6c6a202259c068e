-- The stream ends with the silences that a look at the whole topic finds.
SELECT * FROM ${producer_silences}
