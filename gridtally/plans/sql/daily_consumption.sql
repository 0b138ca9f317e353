-- uses: sink_daily
SELECT * EXCLUDE (energy_stn) FROM sink_daily
