-- Products whose description contains 'bomba', letter case ignored.
SELECT SEQMA04, Y04002 FROM ma04 WHERE Y04002 ILIKE '%bomba%'
