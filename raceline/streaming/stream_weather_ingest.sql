-- uses: weather_documents_flat
SELECT * EXCLUDE (time_unix) FROM weather_documents_flat
