-- uses: deciding_yields
SELECT * FROM deciding_yields
