-- The built-in stop words that are long enough to matter.
SELECT unnest(['this', 'that', 'with', 'from', 'have', 'your'])
