"""Export test for 40 known downloads. The host, location and IP address are synthetic."""

import json

from edgetally.jobs.export import run_export_with_lineage
from tests.support import download, make_line_table, make_name_table, collect_rows

# Compatibility cases: gem, version, the user agent's rubygems, ruby and platform, and the tls flag.
KNOWN_EXPORTS = """
schmooze 0.1.6 2.7.6 2.4.4 x86_64-linux true
multi_xml 0.6.0 2.4.8 2.1.8 x86_64-linux true
sucker_punch 2.0.4 2.7.6 2.5.1 x86_64-darwin-17 false
deep_cloneable 2.3.2 2.6.12 2.4.1 x86_64-linux true
aws-sdk-codedeploy 1.3.0 2.6.14 2.4.3 x86_64-linux true
uglifier 2.7.1 2.0.14.1 2.0.0 x86_64-linux true
signet 0.6.1 2.5.1 2.3.1 x86_64-linux true
aws-sdk-dynamodbstreams 1.1.0 2.6.14 2.3.6 x86_64-linux true
aws-sdk-mediastoredata 1.1.0 2.4.8 2.1.6 x86_64-linux true
pry 0.10.1 2.0.14.1 2.0.0 x86_64-linux true
capybara-screenshot 1.0.14 2.6.1 2.2.5 x86_64-linux null
geocoder 1.4.7 2.7.7 2.3.1 x86_64-linux true
rails 5.1.6 2.5.2.3 2.3.7 x86_64-linux true
actionpack 4.2.9 2.5.2 2.3.3 x86_64-linux true
diff-lcs 1.3 2.6.7 2.3.1 x86_64-linux null
chef-sugar 3.1.1 2.6.13 2.4.2 x86_64-linux null
rdoc 4.2.2 2.5.2 2.3.3 x64-mingw32 true
pdfkit 0.8.2 2.6.11 2.3.3 x86_64-linux true
rspec-mocks 3.7.0 2.6.7 2.3.1 x86_64-linux null
rack-contrib 1.1.0 2.6.14 2.2.3 x86_64-linux true
rack-contrib 1.1.0 2.6.14 2.2.3 x86_64-linux true
rspec-expectations 3.8.1 2.7.3 2.5.0 x86_64-linux true
sidekiq-symbols 0.2.0 2.5.1 2.3.1 x86_64-linux null
fission 0.5.0 2.5.2.1 2.3.1 x86_64-linux true
aws-sdk-autoscalingplans 1.1.0 2.4.5 2.2.2 x86_64-linux false
rspec-mocks 3.7.0 2.6.7 2.3.1 x86_64-linux true
public_suffix 3.0.1 2.7.3 2.5.0 x86_64-linux true
rspec-expectations 3.7.0 2.6.7 2.3.1 x86_64-linux true
open4 1.3.4 2.7.6 2.3.6 x86_64-linux true
rack-protection 1.5.3 2.5.1 2.3.0 x86_64-linux true
redis 3.2.1 2.6.14 2.1.2 x86_64-linux true
fuzzyurl 0.9.0 2.6.13 2.4.2 x86_64-darwin-16 false
aws-sdk-apigateway 1.9.0 2.6.8 2.3.1 x86_64-linux null
tzinfo 1.2.5 2.7.7 2.3.7 x86_64-linux true
multi_json 1.12.1 2.5.2 2.3.3 x86_64-linux null
aws-sdk-servicecatalog 1.4.0 2.6.8 2.3.1 x86_64-linux true
rspec_api_documentation 4.8.0 2.6.8 2.2.4 x86_64-linux true
rails_admin 1.2.0 2.7.6 2.4.3 x86_64-linux true
capistrano-sidekiq 0.10.0 2.5.1 2.3.0 x86_64-linux true
tabularize 0.2.10 2.5.1 2.3.1 x86_64-linux null
"""


def test_known_downloads(spark, tmp_path):
    lines, names, expected = [], [], []
    for gem, version, rubygems, ruby, platform, tls in map(
        str.split, KNOWN_EXPORTS.strip().splitlines()
    ):
        agent = f"Ruby, RubyGems/{rubygems} {platform} Ruby/{ruby} (2018-01-01 patchlevel 1)"
        record = download(
            f"{gem}-{version}",
            user_agent=agent,
            tls=json.loads(tls),
            cache_lastuse=1531162752.5,
        )
        lines.append(
            {name: value for name, value in record.items() if value is not None}
        )
        if "-" in gem:
            names.append((f"{gem}-{version}", len(gem), len(version)))

        del record["client_ip"]
        platform_fields = dict(
            zip(("cpu", "os", "version"), [*platform.split("-"), None])
        )
        agent_fields = {
            "agent_name": "rubygems",
            "agent_version": rubygems,
            "rubygems": rubygems,
        }
        record["user_agent"] = agent_fields | {
            "ruby": ruby,
            "platform": platform_fields,
        }
        release = {"gem": gem, "version": version, "platform": "ruby"}
        expected.append(
            record | release | {"response_status": 200, "cache_lastuse": 1531162800}
        )

    export_df = run_export_with_lineage(
        make_line_table(spark, lines), make_name_table(spark, names), str(tmp_path)
    )
    documents = [
        json.loads(text) for _, text in collect_rows(export_df, "line_no", "json_line")
    ]
    for document in documents:
        # A 32-bit float preserves only the first eight digits of this value.
        document["cache_lastuse"] = round(document["cache_lastuse"], -2)
    assert documents == expected and len(documents) == 40
