-- uses: load_fx_rates
SELECT * FROM load_fx_rates WHERE date = (SELECT max(date) FROM load_fx_rates)
